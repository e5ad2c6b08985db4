"""Partition trigrams of 64-bit symbols into shards and serialize them in a few bytes per trigram.

Trigrams are partitioned by model and middle symbol, which co-locates each one with its history, its last bigram and
that bigram's history. To limit skew, a hot middle symbol is salted across several shards by the preceding symbol.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.llm.packing import delta_encode, pack, unpack
from uncapped.llm.words import hash_pairs, cache_per_worker, run_start_mask

# Up to this many of the most frequent symbols are encoded as their rank. The rest are left as is, so none are lost.
SHORT_CODES = 1 << 19
# A salted symbol contributes at most this fraction of the average shard size to each of its shards.
SLICE_SIZE_FRACTION = 0.25

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Trigrams(NamedTuple):
    """A columnar batch of trigrams: the model and three symbols of each, as unsigned integers."""

    model: np.ndarray
    first: np.ndarray
    second: np.ndarray
    third: np.ndarray

    def take(self, indices: np.ndarray) -> "Trigrams":
        """Return the trigrams at the given indices."""
        return self._make(column[indices] for column in self)

    def keys(self, field: str, *extra_fields: str) -> np.ndarray:
        """Return a hash key per trigram, combining its model (already a hash) with the named symbol fields."""
        keys = self.model + getattr(self, field)
        for name in extra_fields:
            keys = hash_pairs(keys, getattr(self, name))
        return keys

    def packed(self, *extra_columns: np.ndarray) -> bytes:
        """Serialize the trigrams and any extra columns. Output is smallest when sorted by model and middle symbol."""
        return pack(
            delta_encode(self.model),
            self.first,
            delta_encode(self.second),
            self.third,
            *extra_columns,
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> tuple:
        """Deserialize a payload from ``packed`` into the trigrams and any extra columns."""
        model, first, second, third, *extra_columns = unpack(payload)
        return cls(model.cumsum(), first, second.cumsum(), third), *extra_columns


def multiplicative_hash(keys: np.ndarray) -> np.ndarray:
    """Hash keys bijectively, so that even consecutive keys differ in their high bits."""
    return keys * _HASH_MULTIPLIER


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    A direct sort is much faster than an argsort, so the indices are packed into the low bits before sorting. The few
    hashes that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes[order]
    for prefix in np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    ):
        ties = slice(
            sorted_hashes.searchsorted(prefix),
            sorted_hashes.searchsorted(prefix | index_mask, "right"),
        )
        order[ties] = order[ties][np.argsort(sorted_hashes[ties])]
        sorted_hashes[ties].sort()
    return sorted_hashes, order


def count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and that key's occurrence count or, if given, the sum of its ``counts``."""
    sorted_hashes, order = sort_hashes(multiplicative_hash(keys))
    starts = np.flatnonzero(run_start_mask(sorted_hashes))
    sums = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return order[starts], sums.astype(np.uint64)


class TrigramPartitioner:
    """Partitions trigrams into ``shards`` shards.

    ``frequent_symbols`` lists the most frequent symbols in rank order, and ``slices`` gives the number of shards that
    each hot symbol is salted across.
    """

    def __init__(self, frequent_symbols: np.ndarray, slices: np.ndarray, shards: int):
        self.ranks = pd.Index(frequent_symbols)
        self.slices = np.append(slices, 1).astype(np.uint64)
        self.shards = shards

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        """Encode frequent symbols as their rank, leaving the others unchanged."""
        ranks = self.ranks.get_indexer(symbols)
        return np.where(ranks < 0, symbols, ranks.astype(np.uint64))

    def spread(self, encoded: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the base shard of each trigram's middle symbol and the number of consecutive shards it spans."""
        ranks = np.minimum(encoded.second, len(self.slices) - 1).view(np.int64)
        return _hash_to_bucket(encoded.keys("second"), self.shards), self.slices.take(
            ranks
        )

    def deal(
        self, encoded: Trigrams, secondary_sort_key: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each shard id with the indices of its trigrams, ordered to compress well."""
        base_shard, slices = self.spread(encoded)
        shard = (base_shard + _hash_to_bucket(encoded.first, slices)) % self.shards
        middle_key = np.where(
            encoded.second < 1 << 20, encoded.second, encoded.second >> 44 | 1 << 20
        )
        order = np.argsort(
            shard << 42
            | encoded.model >> 55 << 33
            | middle_key << 12
            | np.minimum(secondary_sort_key, 0xFFF)
        )
        starts = np.flatnonzero(run_start_mask(shard[order]))
        return zip(shard[order[starts]].tolist(), np.split(order, starts[1:]))


def _hash_to_bucket(keys: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each key deterministically to a bucket in ``[0, num_buckets)``."""
    return (multiplicative_hash(keys) >> 32) * num_buckets >> 32


def plan_shards(
    symbol_counts_df: DataFrame, min_shards: int, shard_size: int
) -> tuple[int, Callable[[], TrigramPartitioner]]:
    """Return the shard count and a getter for the per-worker partitioner.

    ``symbol_counts_df`` is a materialized table of ``symbol`` and ``count``. With ``n`` symbol occurrences in total
    there are fewer than ``sqrt(2 * n)`` distinct counts, so the histogram is small enough to collect.
    """
    histogram = (
        symbol_counts_df.groupBy("count")
        .agg(F.count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts, n_symbols = (column.to_numpy() for column in histogram.columns)
    total = int(counts @ n_symbols)
    count_cutoff = int(counts[n_symbols.cumsum() > SHORT_CODES].max(initial=0))
    shards = max(min_shards, math.ceil(total / shard_size))
    sort_keys = [("count", "descending"), ("symbol", "ascending")]
    frequent = (
        symbol_counts_df.filter(F.col("count") > count_cutoff)
        .toArrow()
        .sort_by(sort_keys)
    )
    slices = np.minimum(
        np.ceil(
            frequent["count"].to_numpy() / max(total, 1) * shards / SLICE_SIZE_FRACTION
        ),
        shards,
    )
    ranked_symbols = frequent["symbol"].to_numpy().view(np.uint64)
    return shards, cache_per_worker(
        symbol_counts_df.sparkSession,
        TrigramPartitioner,
        ranked_symbols,
        slices[slices > 1],
        shards,
    )
