"""NumPy and Arrow helpers for word-level processing of text batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

T = TypeVar("T")

# Target number of text bytes that a task processes at a time. A longer text is never split across slices.
SLICE_BYTES = 4 << 20


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group consecutive items into ``[start, end)`` ranges with a total size of about ``limit`` each."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, so a reused worker does not retain it for later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_value_slices(
    arrays: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of non-null string or binary arrays, about ``limit`` bytes each, to bound memory usage."""
    release_memory()
    for values in arrays:
        yield from _slices(values, byte_sizes(values), limit)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes in ``columns`` (default ``text``), to bound memory usage."""
    for batch in batches:
        yield from _slices(
            batch,
            sum(byte_sizes(batch[column]) for column in columns or ["text"]),
            limit,
        )


def _slices(data: T, sizes: np.ndarray, limit: int) -> Iterator[T]:
    for start, end in slice_bounds(sizes, limit):
        yield data[start:end]
        # Workers are reused across tasks, and Arrow would otherwise retain the memory of the largest slice.
        pa.default_memory_pool().release_unused()


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the per-value offsets."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array from bytes and offsets. Inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids into one binary value of little-endian unsigned 32-bit integers."""
    return from_raw_bytes(ids.astype("<u4"), offsets * 4, pa.binary())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any column differs from the previous row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, deterministic across tasks."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into an order-sensitive hash."""
    return splitmix64(left) + right


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining progressively wider, possibly overlapping, halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every ``width``-word window that fits within a single text."""
    window_offsets = sizes_to_offsets(np.maximum(np.diff(offsets) - width + 1, 0))
    text_indices = offsets_to_parent_indices(window_offsets)
    return (
        np.arange(len(text_indices)) + (offsets - window_offsets)[text_indices],
        text_indices,
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        split = pc.ascii_split_whitespace(texts)
        encoded = split.values.dictionary_encode()
        is_word = byte_sizes(split.values) > 0
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            sizes_to_offsets(is_word)[split.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_values(self.vocabulary)[self.codes]


class TokenCache:
    """Caches the token ids of up to about ``capacity`` words to avoid tokenizing them repeatedly."""

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], capacity: int = 1_500_000
    ):
        self.tokenize = tokenize
        self.capacity = capacity
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-text offsets."""
        if len(self.words) > self.capacity:
            # Frequent words tend to be cached first, so evict the newer half.
            self.words, self.ids = (
                self.words[: self.capacity // 2],
                self.ids[: self.capacity // 2],
            )
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_indices = (
            pc.index_in(self.words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self.words) + np.arange(len(misses))
            self.ids = pa.concat_arrays(
                [self.ids, self.tokenize(vocabulary.take(misses))]
            )
            self.words = pa.concat_arrays([self.words, vocabulary.take(misses)])
        ids_per_word = self.ids.take(cache_indices[words.codes])
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy().astype(np.int64)[words.offsets],
        )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter, for use in tasks, that lazily builds ``factory(*args)`` once per Python worker.

    The arguments are broadcast, and the result stays cached for as long as the worker holds that broadcast.
    """
    state_bc = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in state_bc.value:
            state_bc.value["built"] = factory(*state_bc.value["arguments"])
        return state_bc.value["built"]

    return get_or_create
