"""Resample sources to target weights with Poisson replication, using only DataFrame operations.

A source's repetition rate is its target size in the mixture divided by its actual size. Each document's copy count
is sampled from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of its id. Documents
are sampled independently, so no per-source window or sort is needed at any scale, and reruns are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.llm.corpus import deterministic_uniform, text_or_empty
from uncapped.operators.joins import lookup_join
from uncapped.session import get_shuffle_partitions
from uncapped.sources.scratch import materialize

# Maximum copies of a document per chunk. Larger counts are split into chunks and distributed across the cluster.
COPIES_PER_CHUNK = 64
# A Poisson count is within this many times (stddev + 1) of its mean, except with negligible probability.
_POISSON_SEARCH_STDDEVS = 12
# Above this mean, P(X = 0) risks underflowing a double, so the CDF summation starts near the mean.
_LARGE_RATE_THRESHOLD = 500


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result across all partitions.

    In expectation, each ``source`` contributes its share of ``weights`` and the mixture is ``epochs`` times the
    corpus size. Sources missing from ``weights`` are dropped; the weights of absent or all-empty sources are
    redistributed to the rest. Without ``weights``, a source's weight is its size to the power ``1 / temperature``.
    ``size`` defaults to a document's character count. ``annotate`` adds ``repetition_rate``, ``n_copies``,
    ``copy_number`` (0-based) and ``shuffle_key``; sorting by that key gives the same order on any cluster.

    A null source is treated as a regular source. Null and empty texts have size zero and are replicated at their
    source's rate. Rows with a null id are sampled by a hash of their text, and rows with the same id use the same
    random value.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and the weights and epochs finite and not negative."
        )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())).alias(
            "identity"
        ),
        (F.length(text_or_empty()) if size is None else size).alias("size"),
    )
    rates = _compute_sampling_rates(rows, weights, temperature, epochs)
    with_rates = lookup_join(
        rows.drop("size"), rates, ["source"], spread_by=["identity"]
    )
    with_counts = with_rates.withColumn(
        "n_copies",
        poisson_quantile(deterministic_uniform("identity", F.lit(seed)), F.col("rate")),
    )
    replicated = _replicate(
        with_counts,
        is_heavy=not rates.filter(F.col("rate") > COPIES_PER_CHUNK).isEmpty(),
    )
    with_shuffle_key = replicated.withColumn(
        "shuffle_key", F.xxhash64("identity", F.lit(seed), "copy_number")
    )
    output_row = F.col("row")
    if annotate:
        output_row = output_row.withField("repetition_rate", F.col("rate"))
        for name in ("n_copies", "copy_number", "shuffle_key"):
            output_row = output_row.withField(name, F.col(name))
    shuffled = with_shuffle_key.repartition("shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )
    return shuffled.select(output_row.alias("row")).select("row.*")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``."""
    search_radius = _POISSON_SEARCH_STDDEVS * (F.sqrt(mean) + 1)
    start = F.when(
        mean > _LARGE_RATE_THRESHOLD, F.floor(mean - search_radius)
    ).otherwise(0)
    # Stirling's series is accurate to rounding error here, since a nonzero start is at least in the hundreds.
    log_factorial = (
        start * F.log(start)
        - start
        + F.log(2 * math.pi * start) / 2
        + F.try_divide(F.lit(1), 12 * start)
    )
    start_pmf = F.exp(
        F.when(start > 0, start * F.log(mean) - log_factorial).otherwise(0) - mean
    )

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return F.struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        return F.when(acc["total"] >= probability, acc).otherwise(
            make_state(count, pmf, acc["total"] + pmf)
        )

    counts = F.sequence(start + 1, F.ceil(mean + search_radius))
    return F.aggregate(
        counts,
        make_state(start, start_pmf, start_pmf),
        accumulate_cdf,
        lambda acc: acc["count"],
    )


def _compute_sampling_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*named_weights]).cast("array<string>"),
            F.lit([*named_weights.values()]),
        )
        name = F.col("source.name")
        weight = F.when(name.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, name)
        )
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    sources = materialize(
        source_sizes.filter(F.col("size") > 0).withColumn("weight", weight)
    )
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * corpus_size / total_weight if total_weight else 0.0
    included_sources = sources.filter(F.col("weight") > 0)
    return included_sources.select(
        "source", (F.col("weight") * size_per_weight / F.col("size")).alias("rate")
    )


def _replicate(df: DataFrame, is_heavy: bool) -> DataFrame:
    last_copy = F.col("n_copies") - 1
    chunks = df.withColumn(
        "run",
        F.explode(
            F.when(
                last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_CHUNK))
            )
        ),
    )
    if is_heavy:
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), "identity", "run"
        )
    return chunks.withColumn(
        "copy_number",
        F.explode(
            F.sequence("run", F.least(F.col("run") + COPIES_PER_CHUNK - 1, last_copy))
        ),
    )
