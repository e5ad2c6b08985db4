"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998), stored as sharded counts.

Models and symbols are identified by 64-bit hashes, so vocabulary size is unbounded and many models share one table.
All out-of-vocabulary symbols are treated as a single extra symbol.

With ``P(w | h) = discounted(h w) + backoff(h) * P(w | shorter h)``, almost everything needed to score a trigram comes
from trigrams with the same middle symbol, which are co-located in its shard. The packed trigrams therefore stay in
place. Only cross-shard statistics are aggregated and joined back: the unigram counts, the bigram counts of symbols
that are split across shards, and the discounts.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.functions.records import make_struct
from uncapped.llm.packing import delta_encode, pack, unpack
from uncapped.llm.trigrams import (
    TrigramPartitioner,
    Trigrams,
    multiplicative_hash,
    sort_hashes,
    count_by_key,
)
from uncapped.llm.words import hash_pairs, run_start_mask
from uncapped.sources.scratch import materialize

# Padding symbol, added twice before each text and once after it. Its bits are pseudorandom, like those of a hash.
BOUNDARY_SYMBOL = 0x6A09E667F3BCC908
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_PARTIAL_COUNT_COLUMNS = (
    "order",
    "shard",
    "slices",
    "model",
    "second",
    "third",
    "count",
    "n",
)
_PARTIAL_COUNT_SCHEMA = ", ".join(
    [*(f"`{name}` long" for name in _PARTIAL_COUNT_COLUMNS), "payload binary"]
)


def estimate_model_parts(
    trigrams: DataFrame, num_shards: int, dealer: Callable[[], TrigramPartitioner]
) -> DataFrame:
    """Estimate the models and return the packed ``payload`` rows of each ``shard`` and model ``part``.

    ``trigrams`` must be materialized, with each shard's distinct trigrams and counts packed in ``payload``. A shard may
    span several blocks, provided its trigrams with the same model and middle symbol are in the same block.
    """
    partial_counts = materialize(
        trigrams.mapInArrow(
            partial(_compute_partial_counts, dealer), _PARTIAL_COUNT_SCHEMA
        )
    )
    bigram_groups = partial_counts.filter(F.col("slices").isNotNull()).groupBy(
        "shard", "slices", "model", "second", "third"
    )
    bigrams = materialize(bigram_groups.agg(F.sum("count").alias("count")))
    target_shards = F.explode(F.sequence("shard", F.col("shard") + F.col("slices") - 1))
    replicated_bigrams = bigrams.withColumn("shard", target_shards).withColumn(
        "shard", F.col("shard") % num_shards
    )

    # Unigrams far outnumber the other partial counts, so shuffle them as packed payloads to each symbol's shard and back.
    unigram_lookups = replicated_bigrams.select(
        "shard", "model", F.explode(F.array("second", "third")), F.lit(0)
    ).distinct()
    split_unigrams = bigrams.select(
        F.col("shard").alias("sender"), "model", "third", F.lit(1).alias("count")
    ).union(unigram_lookups)
    packets = _pack_by_shard(
        split_unigrams.withColumn("shard", F.pmod("third", F.lit(num_shards))),
        *split_unigrams.columns,
    )
    packets = packets.union(
        partial_counts.select("shard", "payload").dropna()
    ).repartition(num_shards, "shard")
    unigrams = materialize(
        packets.groupBy("shard").applyInArrow(_count_unigrams, _PARTIAL_COUNT_SCHEMA)
    )

    count_of_counts = (
        partial_counts.union(unigrams).select("model", "order", "count", "n").dropna()
    )
    order_stats = materialize(
        _compute_discounts(
            count_of_counts.union(bigrams.select("model", F.lit(2), "count", F.lit(1)))
        )
    )
    replicated_stats = order_stats.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    parts = {
        "trigrams": trigrams,
        "bigrams": _pack_by_shard(
            replicated_bigrams, "model", "second", "third", "count"
        ),
        "unigrams": unigrams.select("shard", "payload").dropna(),
        "discounts": _pack_by_shard(
            replicated_stats.select("*", F.inline("discounts")),
            "model",
            "order",
            "count",
            "discount",
        ),
        "models": _pack_by_shard(
            replicated_stats.filter(F.col("order") == 1), "model", "total", "unseen"
        ),
    }
    return reduce(
        DataFrame.unionByName,
        [df.withColumn("part", F.lit(name)) for name, df in parts.items()],
    )


class _LookupTable:
    """Vectorized hash table built from ``chunks`` of keys and values. The list is cleared before sorting to free memory.

    Lookups probe linearly from the first key with the same leading bits, which takes one or two steps at any size.
    """

    def __init__(self, chunks: list[tuple[np.ndarray, np.ndarray]]):
        keys, values = map(np.concatenate, zip(*chunks))
        chunks.clear()
        keys = multiplicative_hash(keys)
        keys, sort_order = sort_hashes(keys)
        self.values = values[sort_order]
        del values, sort_order
        prefix_bits = max(len(keys).bit_length(), 1)
        self.shift = 64 - prefix_bits
        self.starts = np.full(
            1 << prefix_bits, len(keys), np.min_scalar_type(len(keys))
        )
        np.minimum.at(
            self.starts,
            (keys >> self.shift).view(np.int64),
            np.arange(len(keys), dtype=self.starts.dtype),
        )
        # Append the maximum key as a sentinel so that every probe terminates.
        self.keys = np.append(keys, ~np.uint64(0))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        keys = multiplicative_hash(keys)
        positions = self.starts.take((keys >> self.shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys.take(positions) < keys)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            pending = pending[self.keys.take(next_positions) < keys[pending]]
        found = np.flatnonzero(
            (self.keys.take(positions) == keys) & (positions < len(self.values))
        )
        values = np.full(len(keys), default)
        values[found] = self.values.take(positions[found])
        return values


class ModelShard:
    """Probability tables for scoring one shard's trigrams, built from the output of ``estimate_model_parts``."""

    def __init__(
        self, parts: Mapping[str, Sequence[bytes]], dealer: TrigramPartitioner
    ):
        def unpack_part(part: str, num_columns: int) -> list[np.ndarray]:
            return _unpack_rows(parts.get(part) or [pack(*[[]] * num_columns)])

        model, order, count, discount = unpack_part("discounts", 4)
        self.discounts = _LookupTable(
            [(hash_pairs(model + order, count), discount.view(np.float64))]
        )
        model, total, unseen = unpack_part("models", 3)
        totals = _LookupTable([(model, total)])
        self.unseen = _LookupTable([(model, unseen.view(np.float64))])
        model, symbol, count = unpack_part("unigrams", 3)
        discounted_probs = (count - self._discount(model, 1, count)) / totals.get(
            model, 1.0
        )
        self.unigrams = _LookupTable([(model + symbol, discounted_probs)])

        chunks_by_order = {2: ([], []), 3: ([], [])}

        def add_ngrams(order: int, *ngram_columns: np.ndarray) -> None:
            for chunks, chunk in zip(
                chunks_by_order[order], self._smoothed(order, *ngram_columns)
            ):
                chunks.append(chunk)

        model, second, third, count = unpack_part("bigrams", 4)
        add_ngrams(2, model, model + second, third, count)
        for trigrams, counts in map(
            Trigrams.unpacked, parts.get("trigrams") or [pack(*[[]] * 5)]
        ):
            add_ngrams(
                3,
                trigrams.model,
                trigrams.keys("second", "first"),
                trigrams.third,
                counts,
            )
            bigrams, counts = _count_bigram_continuations(
                trigrams.take(dealer.spread(trigrams)[1] == 1)
            )
            add_ngrams(2, bigrams.model, bigrams.keys("second"), bigrams.third, counts)
        self.bigrams, self.trigrams = (
            tuple(map(_LookupTable, chunks_by_order[order])) for order in (2, 3)
        )

    def weights(self, trigrams: Trigrams) -> np.ndarray:
        """Return per-trigram weights that sum to a text's log probability, or to 0 for an unknown model.

        This shard has the last symbol's unigram probability only if that symbol was observed after the middle one;
        otherwise it is just a multiplicative factor. The factor is therefore deferred to the next trigram, where the
        symbol is in the middle. The closing boundary's factor is applied by the text's first trigram.
        """
        # Values that depend only on the model and middle symbol are looked up once per run of equal keys.
        run_starts = np.flatnonzero(run_start_mask(trigrams.model, trigrams.second))
        run_heads = trigrams.take(run_starts)
        expand_runs = partial(
            np.repeat, repeats=np.diff(run_starts, append=len(trigrams.model))
        )
        unseen_prob = self.unseen.get(run_heads.model, 1.0)
        middle_keys = run_heads.keys("second")
        unigram_prob = self.unigrams.get(trigrams.keys("third"), 0.0) + expand_runs(
            unseen_prob
        )
        (discounted, backoff), history = self.bigrams, expand_runs(middle_keys)
        probability = (
            discounted.get(hash_pairs(history, trigrams.third), 0.0)
            + expand_runs(backoff.get(middle_keys, 1.0)) * unigram_prob
        )
        (discounted, backoff), history = self.trigrams, hash_pairs(
            history, trigrams.first
        )
        probability = (
            discounted.get(hash_pairs(history, trigrams.third), 0.0)
            + backoff.get(history, 1.0) * probability
        )
        return np.log(
            probability
            / unigram_prob
            * expand_runs(self.unigrams.get(middle_keys, 0.0) + unseen_prob)
        )

    def _discount(self, model: np.ndarray, order: int, count: np.ndarray) -> np.ndarray:
        return self.discounts.get(
            hash_pairs(model + order, np.minimum(count, len(FALLBACK_DISCOUNTS))), 0.0
        )

    def _smoothed(
        self,
        order: int,
        model: np.ndarray,
        history: np.ndarray,
        symbol: np.ndarray,
        count: np.ndarray,
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Return each n-gram's discounted probability and each history's backoff weight, as (keys, values) pairs."""
        discount = self._discount(model, order, count)
        unique_indices, history_codes = _factorize(history)
        totals = np.bincount(history_codes, count)
        discounted_probs = (
            hash_pairs(history, symbol),
            (count - discount) / totals[history_codes],
        )
        return discounted_probs, (
            history[unique_indices],
            np.bincount(history_codes, discount) / totals,
        )


def _count_bigram_continuations(trigrams: Trigrams) -> tuple[Trigrams, np.ndarray]:
    """Given distinct trigrams, return one representative per suffix bigram and that bigram's continuation count."""
    unique_indices, counts = count_by_key(trigrams.keys("second", "third"))
    return trigrams.take(unique_indices), counts


def _compute_partial_counts(
    dealer: Callable[[], TrigramPartitioner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial counts for the cross-shard aggregations.

    Rows with ``n`` give the number of unsplit n-grams that have a given ``count``. Rows with ``slices`` hold a partial
    ``count`` for a bigram that is split across shards. Rows with a ``payload`` hold partial unigram counts and list
    every unigram the shard needs, even if its count is 0.
    """
    blocks = chain.from_iterable(
        zip(batch["shard"].to_pylist(), batch["payload"]) for batch in batches
    )
    for shard, shard_blocks in groupby(blocks, itemgetter(0)):
        unigrams = []
        for _, payload in shard_blocks:
            trigrams, counts = Trigrams.unpacked(payload.as_py())
            bigrams, bigram_counts = _count_bigram_continuations(trigrams)
            base_shard, num_slices = dealer().spread(bigrams)
            is_local = num_slices == 1
            is_split = num_slices > 1
            for order, model, count in (
                (3, trigrams.model, counts),
                (2, bigrams.model[is_local], bigram_counts[is_local]),
            ):
                yield _count_of_counts(order, model, count)
            split_bigrams = bigrams.take(is_split)._asdict()
            yield _build_partial_count_batch(
                is_split.sum(),
                **split_bigrams,
                shard=base_shard[is_split],
                slices=num_slices[is_split],
                count=bigram_counts[is_split],
            )
            model = np.tile(bigrams.model, 2)
            symbol = np.concatenate([bigrams.third, bigrams.second])
            unigrams.append(
                _sum_symbol_counts(
                    model,
                    symbol,
                    np.append(is_local, np.zeros(len(is_local), np.int64)),
                )
            )
        model, symbol, count = _sum_symbol_counts(*map(np.concatenate, zip(*unigrams)))
        yield _build_shard_packets(
            symbol.view(np.int64) % dealer().shards,
            np.full(len(model), shard),
            model,
            symbol,
            count,
        )


def _count_unigrams(packets: pa.Table) -> pa.Table:
    """Sum one shard's partial unigram counts. Return the count-of-counts and a packet of totals per source shard."""
    source_shard, model, symbol, count = _unpack_rows(packets["payload"].to_pylist())
    unique_indices, unigram_codes = _factorize(model + symbol)
    totals = np.bincount(unigram_codes, count).astype(np.uint64)
    response_packets = _build_shard_packets(
        source_shard, model, symbol, totals[unigram_codes]
    )
    return pa.Table.from_batches(
        [_count_of_counts(1, model[unique_indices], totals), response_packets]
    )


def _count_of_counts(
    order: int, model: np.ndarray, count: np.ndarray
) -> pa.RecordBatch:
    unique_indices, n = count_by_key(hash_pairs(model, count))
    return _build_partial_count_batch(
        len(n),
        order=order,
        model=model[unique_indices],
        count=count[unique_indices],
        n=n,
    )


def _build_shard_packets(shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack ``columns`` into one row per ``shard``. The last three columns must be the model, symbol and count."""
    *_, model, symbol, _ = columns
    sort_order = np.argsort(
        shard.astype(np.uint64) << 42 | model >> 46 << 24 | np.minimum(symbol, 0xFFFFFF)
    )
    starts = np.flatnonzero(run_start_mask(shard[sort_order]))
    payloads = [
        pack(*(delta_encode(column[indices]) for column in columns))
        for indices in np.split(sort_order, starts[1:])
    ]
    return _build_partial_count_batch(
        len(payloads), payloads, shard=shard[sort_order[starts]]
    )


def _build_partial_count_batch(
    size: int, payloads: list[bytes] | None = None, **numbers: np.ndarray | int
) -> pa.RecordBatch:
    provided_columns = {
        name: np.broadcast_to(values, size).astype(np.int64)
        for name, values in numbers.items()
    }
    columns = {
        name: provided_columns.get(name, pa.nulls(size, pa.int64()))
        for name in _PARTIAL_COUNT_COLUMNS
    }
    return pa.record_batch(
        columns | {"payload": payloads or pa.nulls(size, pa.binary())}
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and each key's integer code into those indices."""
    sorted_hashes, sort_order = sort_hashes(multiplicative_hash(keys))
    is_first = run_start_mask(sorted_hashes)
    codes = np.empty(len(keys), np.int64)
    codes[sort_order] = is_first.cumsum() - 1
    return sort_order[is_first], codes


def _sum_symbol_counts(
    model: np.ndarray, symbol: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique_indices, count = count_by_key(hash_pairs(model, symbol), count)
    return model[unique_indices], symbol[unique_indices], count


def _compute_discounts(count_of_counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for each model and order from the number of n-grams with counts 1 to 4.

    For unigrams, ``total`` is the sum of the counts and ``unseen`` is the probability of an out-of-vocabulary symbol.
    """
    n = {
        count: F.sum(F.when(F.col("count") == count, F.col("n")).otherwise(0))
        for count in range(1, 5)
    }
    scale = F.try_divide(n[1], n[1] + 2 * n[2])
    discounts = {}
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        discount = count - (count + 1) * scale * F.try_divide(n[count + 1], n[count])
        discounts[count] = F.when(
            (discount > 0) & (discount < count), discount
        ).otherwise(fallback)
    num_ngrams = F.sum("n")
    total = F.sum(F.col("n") * F.col("count"))
    discounted_mass = (
        discounts[1] * n[1]
        + discounts[2] * n[2]
        + discounts[3] * (num_ngrams - n[1] - n[2])
    )
    return count_of_counts.groupBy("model", "order").agg(
        F.array(
            *(
                make_struct(count=count, discount=discount)
                for count, discount in discounts.items()
            )
        ).alias("discounts"),
        total.alias("total"),
        (discounted_mass / total / (num_ngrams + 1)).alias("unseen"),
    )


def _pack_by_shard(rows: DataFrame, *columns: str) -> DataFrame:
    return (
        rows.select("shard", *columns)
        .groupBy("shard")
        .applyInArrow(_pack_rows, "shard long, payload binary")
    )


def _pack_rows(rows: pa.Table) -> pa.Table:
    """Sort and delta-encode one shard's rows into a single payload. Floats are encoded by their bit patterns."""
    sorted_rows = rows.drop_columns("shard").sort_by(
        [(name, "ascending") for name in rows.column_names[1:]]
    )
    columns = [column.to_numpy() for column in sorted_rows.columns]
    deltas = [
        delta_encode(values.view(np.uint64) if values.dtype.kind == "f" else values)
        for values in columns
    ]
    return pa.table({"shard": [rows["shard"][0].as_py()], "payload": [pack(*deltas)]})


def _unpack_rows(payloads: Sequence[bytes]) -> list[np.ndarray]:
    return [
        np.concatenate([deltas.cumsum() for deltas in column])
        for column in zip(*map(unpack, payloads))
    ]
