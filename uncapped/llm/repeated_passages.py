"""Substring deduplication: use Aho-Corasick automata to find and remove passages that occur in an earlier document.

Streaming every document through every shard's automaton would cost the corpus size times the number of shards, so text
is partitioned by anchor. A window's anchor (its minimizer) is the minimum hash of the short n-grams inside it: equal
windows have equal anchors, and consecutive windows usually share one and form a segment. Every document is split into
segments, and each segment whose anchor also occurs in another document is routed to that anchor's shard, the only one
that can contain its matches.

An anchor with too many segments is rekeyed by the hashes of its individual windows. A window that is still a hot key is
salted across several shards, each of which also receives its first occurrence. This keeps shards small without
dropping any matches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.llm.corpus import join_annotations, select_texts
from uncapped.llm.phrase_automata import later_occurrences
from uncapped.llm.words import (
    SLICE_BYTES,
    Words,
    reduce_windows,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_raw_bytes,
    run_start_mask,
    slice_bounds,
    iter_text_slices,
    window_starts,
)
from uncapped.operators.joins import lookup_join
from uncapped.sources.scratch import materialize, materialize_step

# Average segments per shard, and the maximum one key may add to a shard. Small automata are much faster per word.
SEGMENTS_PER_SHARD = 256
HOT_KEY_THRESHOLD = 2048

# ``version`` is a hash of the text, which distinguishes different texts that share an id.
_ROW_KEY_COLUMNS = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id long, version int, key long, start int"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, n_windows int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowded: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed`` and ``removed_spans``: zero-based, half-open ``[start, end)`` word ranges. Windows are matched against
    the original input. Repeats within one document, or among rows with the same id, are kept. A null text is treated as
    empty. Rows with a null id cannot be ordered, so they are excluded from matching. Other columns are dropped.
    """
    texts = select_texts(docs).withColumn("version", F.hash("text"))
    texts_with_id = texts.dropna(subset="doc_id")
    spans = materialize_step(
        docs.sparkSession, partial(_find_repeated_spans, texts_with_id, window, crowded)
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed_spans array<array<int>>"
    return join_annotations(texts, spans, _ROW_KEY_COLUMNS, "left").mapInArrow(
        _remove_spans, schema
    )


def _find_repeated_spans(texts: DataFrame, window: int, crowded: int) -> DataFrame:
    candidates = _filter_recurring_segments(
        texts.mapInArrow(partial(_extract_anchor_segments, window), _SEGMENT_SCHEMA)
    )
    segments = candidates.filter(F.col("size") <= crowded)
    hot_segments = candidates.filter(F.col("size") > crowded)
    if not hot_segments.isEmpty():
        windows = _join_segments(texts, hot_segments).mapInArrow(
            partial(_explode_windows, window), _SEGMENT_SCHEMA
        )
        segments = segments.unionByName(
            _salt_hot_keys(_filter_recurring_segments(windows), crowded)
        )

    num_shards = max(math.ceil(segments.count() / SEGMENTS_PER_SHARD), 1)
    texts_with_segments = _join_segments(
        texts, segments.withColumn("key", F.pmod(F.xxhash64("key"), num_shards))
    )
    segment_texts = texts_with_segments.mapInArrow(
        partial(_extract_segment_texts, window), f"{_POSITION_SCHEMA}, text string"
    )
    spans = segment_texts.groupBy("key").applyInArrow(
        lambda shard: later_occurrences(shard, window),
        "doc_id long, version int, start int, end int",
    )
    return spans.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )


def _filter_recurring_segments(segments: DataFrame) -> DataFrame:
    """Keep segments whose key occurs in multiple documents, adding the key's ``size`` and ``first_doc``."""

    def join_shared_keys() -> DataFrame:
        materialized = materialize(segments)
        key_stats = materialized.groupBy("key").agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
        )
        shared_keys = key_stats.filter(F.col("first_doc") != F.col("last_doc")).drop(
            "last_doc"
        )
        return lookup_join(
            materialized,
            shared_keys,
            ["key"],
            spread_by=["doc_id", "start"],
            counted_in="size",
        )

    return materialize_step(segments.sparkSession, join_shared_keys)


def _salt_hot_keys(windows: DataFrame, crowded: int) -> DataFrame:
    """Salt each window's key in proportion to its frequency, replicating its first occurrence to every salt."""
    num_salts = F.ceil(F.col("size") / min(crowded, SEGMENTS_PER_SHARD))
    later_doc_windows = windows.filter(F.col("doc_id") != F.col("first_doc"))
    first_doc_windows = windows.filter(F.col("doc_id") == F.col("first_doc"))
    first_occurrences = (
        first_doc_windows.groupBy("key")
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )
    salted = later_doc_windows.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "start"), num_salts)
    ).unionByName(
        first_occurrences.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    )
    return materialize(
        salted.withColumn("key", F.xxhash64("key", "slice")).drop("slice")
    )


def _join_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    segments_by_row = segments.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("key", "start", "n_windows")).alias("stretches")
    )
    return join_annotations(texts, materialize(segments_by_row), _ROW_KEY_COLUMNS)


def _extract_anchor_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(window // 3, 1)
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"])
        starts, row_indices = window_starts(words.offsets, window)
        anchors = reduce_windows(
            reduce_windows(words.hashes(), ngram_size),
            window - ngram_size + 1,
            np.minimum,
        )[starts]
        is_run_start = run_start_mask(row_indices, anchors)
        # Repetitive text can keep the same anchor indefinitely, so cap each segment at ``window`` windows.
        position_in_run = (
            np.arange(len(starts))
            - np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        )
        first_windows = np.flatnonzero(position_in_run % window == 0)
        rows = row_indices[first_windows]
        lengths = np.diff(first_windows, append=len(starts))
        yield _build_segment_batch(
            batch,
            rows,
            anchors[first_windows],
            starts[first_windows] - words.offsets[rows],
            lengths,
        )


def _explode_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"])
        rows, _, starts, n_windows = _flatten_segments(batch)
        segment_offsets = sizes_to_offsets(n_windows)
        segment_indices = offsets_to_parent_indices(segment_offsets)
        rows = rows[segment_indices]
        starts = (starts - segment_offsets[:-1])[segment_indices] + np.arange(
            len(segment_indices)
        )
        hashes = reduce_windows(words.hashes(), window)[words.offsets[rows] + starts]
        yield _build_segment_batch(batch, rows, hashes, starts, np.ones(len(rows)))


def _extract_segment_texts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        data, word_starts, word_ends, offsets = _find_word_boundaries(batch["text"])
        rows, keys, starts, n_windows = _flatten_segments(batch)
        first_words = offsets[rows] + starts
        byte_starts, byte_ends = (
            word_starts[first_words],
            word_ends[first_words + n_windows + window - 2],
        )
        segments = _build_segment_batch(
            batch, rows, keys, starts, n_windows
        ).drop_columns(["n_windows"])
        for low, high in slice_bounds(byte_ends - byte_starts, SLICE_BYTES):
            texts = [
                data[start:end]
                for start, end in zip(
                    byte_starts[low:high].tolist(), byte_ends[low:high].tolist()
                )
            ]
            yield segments[low:high].append_column(
                "text", pa.array(texts, pa.binary()).view(pa.string())
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        data, word_starts, _, offsets = _find_word_boundaries(batch["text"])
        text_offsets = to_raw_bytes(batch["text"])[1]
        texts, spans_by_row = [], [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        for row, spans in enumerate(spans_by_row):
            # Remove each span with its trailing whitespace only, so the words on either side stay separated.
            word_bounds = np.append(
                word_starts[offsets[row] : offsets[row + 1]], text_offsets[row + 1]
            )
            cut_points = [
                text_offsets[row],
                *(word_bounds[word_index] for span in spans for word_index in span),
                text_offsets[row + 1],
            ]
            texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(cut_points[::2], cut_points[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in spans_by_row
                ],
                "removed_spans": pa.array(spans_by_row, pa.list_(pa.list_(pa.int32()))),
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_word_boundaries(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, each word's start and end byte offsets, and each text's first word index."""
    data, offsets = to_raw_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return data.tobytes(), starts, ends, starts.searchsorted(offsets)


def _build_segment_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    segment_columns = {
        "key": keys.view(np.int64),
        "start": starts.astype(np.int32),
        "n_windows": n_windows.astype(np.int32),
    }
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in _ROW_KEY_COLUMNS},
            **segment_columns,
        }
    )


def _flatten_segments(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index, key, start and window count of every segment in the batch as parallel arrays."""
    segment_lists = batch["stretches"]
    rows = offsets_to_parent_indices(
        sizes_to_offsets(segment_lists.value_lengths().to_numpy())
    )
    return [rows, *(field.to_numpy() for field in segment_lists.flatten().flatten())]
