"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.names import make_unique_name, named
from uncapped.session import get_shuffle_partitions
from uncapped.sources.scratch import materialize

# Salt buckets for hot keys are sized so that at least this many fit in an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 10
# Target rows per side in each block of a many-to-many join.
BLOCK_ROWS = 1024
# Maximum size of the broadcast Bloom filter in 64-bit words, and the keys per word until that limit is reached.
SIEVE_WORDS = 1 << 20
BLOOM_KEYS_PER_WORD = 4


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Whether the planner's size for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(rows)


def is_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled in the DataFrame's session."""
    return _get_broadcast_threshold(rows) >= 0


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup with few rows per key. ``how`` must not be right or full.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise hot keys are salted: fact rows are assigned
    to salt buckets by a hash of the ``spread_by`` columns, and lookup rows are replicated to each bucket.
    Pass ``key_source`` to detect hot keys from a cheaper table with a similar key distribution. To skip counting
    altogether, set ``counted_in`` to a lookup column holding each key's fact count; this requires one row per key.
    """
    keys = list(keys)
    if not fits_broadcast_threshold(lookup):
        # The optimizer only has an upper estimate for a derived table; materializing it gives the actual size.
        lookup = lookup if _is_table_scan(lookup) else materialize(lookup)
        if not fits_broadcast_threshold(lookup):
            hash_col = F.xxhash64(*keys).alias("_key_hash")
            if counted_in:
                key_counts = lookup.select(hash_col, F.col(counted_in).alias("count"))
            else:
                key_counts = materialize(
                    (facts if key_source is None else key_source)
                    .groupBy(hash_col)
                    .count()
                )
            return _salted_join(
                facts, lookup, keys, how, spread_by, _salt_bucket_count(key_counts)
            )
    return facts.join(F.broadcast(lookup), keys, how)


def _is_table_scan(rows: DataFrame) -> bool:
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def _salt_bucket_count(key_counts: DataFrame) -> Column:
    """Map ``_key_hash`` to its salt bucket count, rounded up to a power of two, or null if no salting is needed.

    Each hot key has more than one bucket's share of the rows, so the total bucket count bounds the keys collected.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    rows_per_bucket = F.greatest(
        key_counts.agg(F.sum("count")).scalar() / total_buckets, F.lit(1)
    )
    hot_keys = key_counts.withColumn("needed", F.col("count") / rows_per_bucket).filter(
        F.col("needed") > 1
    )
    hashes_by_power = defaultdict(list)
    for hash_value, power in hot_keys.select(
        "_key_hash", F.ceil(F.log2("needed"))
    ).collect():
        hashes_by_power[power].append(f"{hash_value}L")
    cases = [
        F.when(F.expr(f"_key_hash IN ({', '.join(hashes)})"), 2**power)
        for power, hashes in hashes_by_power.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("long"))


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    slices: Column,
) -> DataFrame:
    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        hashed_df = rows.withColumn("_key_hash", F.xxhash64(*keys)).withColumn(
            "_slices", slices
        )
        return hashed_df.withColumn("_salt", salt).drop("_key_hash", "_slices")

    salted_facts = with_salt(facts, _deterministic_salt("_slices", spread_by))
    replicated_lookup = with_salt(lookup, _explode_salts("_slices"))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def key_hash(keys: Sequence[str]) -> Column:
    """Return the join key hash used by ``split_by_bloom_filter``."""
    return F.xxhash64(*map(named, keys)).alias("key_hash")


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible ``key_hash`` matches in ``hashes`` and non-matches.

    The Bloom filter's size is capped, so more hashes mean more false positives, but never false negatives. If
    broadcasts are disabled, all rows are returned as possible matches. Each output scans ``rows`` separately.
    """
    if not is_broadcast_enabled(rows):
        return rows, rows.limit(0)
    hashes = materialize(hashes.select("key_hash"))
    n_words = min(math.ceil((hashes.count() + 1) / BLOOM_KEYS_PER_WORD), SIEVE_WORDS)
    slot_col, word_col = (
        make_unique_name(name, rows.columns) for name in ("_slot", "_word")
    )

    def build_bitmask(hash_col: Column) -> Column:
        positions = [
            F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    hashes_by_slot = hashes.groupBy(F.pmod("key_hash", F.lit(n_words)).alias(slot_col))
    bloom_filter = materialize(
        hashes_by_slot.agg(F.bit_or(build_bitmask(F.col("key_hash"))).alias(word_col))
    )
    probed_df = rows.withColumn(slot_col, F.pmod(key_hash(keys), F.lit(n_words))).join(
        F.broadcast(bloom_filter), slot_col, "left"
    )
    may_match = (
        F.bitwise_not(F.coalesce(word_col, F.lit(0))).bitwiseAND(
            build_bitmask(key_hash(keys))
        )
        == 0
    )
    columns = list(map(named, rows.columns))
    return probed_df.filter(may_match).select(*columns), probed_df.filter(
        ~may_match
    ).select(*columns)


def split_by_possible_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates whose join keys may be in ``others`` and definite non-matches."""
    other_keys = others.select(
        *[named(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    if fits_broadcast_threshold(rows) or fits_broadcast_threshold(other_keys):
        return rows, rows.limit(0)
    keys_not_null = reduce(and_, [named(key).isNotNull() for key in keys])
    return split_by_bloom_filter(
        rows, keys, other_keys.filter(keys_not_null).select(key_hash(keys))
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left semi join, pre-filtering ``rows`` so that only possible matches are shuffled."""
    return split_by_possible_match(rows, others, keys)[0].join(
        others.select(*keys), list(keys), "left_semi"
    )


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left anti join, pre-filtering ``rows`` so that only possible matches are shuffled. May scan ``rows`` twice."""
    candidate_df, unmatched_df = split_by_possible_match(rows, others, keys)
    return candidate_df.join(others.select(*keys), list(keys), "left_anti").unionByName(
        unmatched_df
    )


def block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join on keys with many rows on both sides, such as the cells of a spatial grid.

    For each hot key, both sides are salted into buckets of about ``block_rows`` rows, and each pair of buckets is
    joined as a separate block to distribute the work across the cluster. Rows must be distinct within each side,
    because the salt is a hash of the row's values. Each side is scanned twice.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / block_rows).alias("_left_slices"),
        F.ceil(F.count_if(~F.col("_is_left")) / block_rows).alias("_right_slices"),
    )
    hot_keys = bucket_counts.filter(F.greatest("_left_slices", "_right_slices") > 1)
    join_keys = keys
    if not hot_keys.isEmpty():
        hot_keys, join_keys = materialize(hot_keys), [
            *keys,
            "_left_slice",
            "_right_slice",
        ]
        left = _assign_blocks(left, hot_keys, keys, "left", "right")
        right = _assign_blocks(right, hot_keys, keys, "right", "left")
    # Cost depends on the number of output pairs, not the input size, so small partitions must not be coalesced.
    left, right = (
        side.repartition(get_shuffle_partitions(side.sparkSession), *join_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop("_left_slice", "_right_slice")


def _assign_blocks(
    rows: DataFrame, crowded: DataFrame, keys: list[str], side: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every bucket on the other side."""
    joined_df = lookup_join(rows, crowded, keys, "left", spread_by=rows.columns)
    return joined_df.filter(~F.col(f"_{other}_slices").eqNullSafe(0)).select(
        *rows.columns,
        _deterministic_salt(f"_{side}_slices", rows.columns).alias(f"_{side}_slice"),
        _explode_salts(f"_{other}_slices").alias(f"_{other}_slice"),
    )


def _deterministic_salt(slices: str, spread_by: Sequence[str]) -> Column:
    """Derive a salt from the row's values alone, so a retried task assigns rows to the same buckets."""
    return F.coalesce(F.pmod(F.xxhash64(*spread_by), slices), F.lit(0))


def _explode_salts(slices: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(slices, F.lit(1)) - 1))
