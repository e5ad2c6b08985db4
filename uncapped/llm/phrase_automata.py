"""Per-shard substring deduplication: confirm recurring passages and match them with an Aho-Corasick automaton."""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from uncapped.llm.words import Words, reduce_windows, run_start_mask, window_starts

_NO_WINDOW = -1


def later_occurrences(stretches: pa.Table, window: int) -> pa.Table:
    """Return word spans ``[start, end)`` of passages in ``stretches`` that also occur in a document with a smaller id.

    Each word is encoded as one character, so matches are exact whole-word sequences and never hash collisions.
    """
    words = Words.of(stretches["text"].combine_chunks())
    doc_ids = stretches["doc_id"].to_numpy()
    # Terminate each text segment with code point 0 so that matches cannot cross segment boundaries.
    code_points = np.insert(words.codes + 1, words.offsets[1:], 0).astype("<u4")
    encoded_text = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    encoded_offsets = words.offsets + np.arange(len(words.offsets))

    starts, lengths, segment_idx = find_recurring_passages(words, doc_ids, window)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, length) in enumerate(
        zip((starts + segment_idx).tolist(), lengths.tolist())
    ):
        automaton.add_word(encoded_text[start : start + length], passage_id)
    automaton.make_automaton()
    matches = automaton.iter(encoded_text) if len(starts) else []
    match_ends, passage_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )

    match_segments = encoded_offsets.searchsorted(match_ends, "right") - 1
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids[match_segments])
    span_ends = (
        stretches["start"].to_numpy()[match_segments]
        + match_ends
        - encoded_offsets[match_segments]
        + 1
    )
    spans = {
        "doc_id": doc_ids[match_segments],
        "version": stretches["version"].to_numpy()[match_segments],
        "start": (span_ends - lengths[passage_ids]).astype(np.int32),
        "end": span_ends.astype(np.int32),
    }
    return pa.table(spans).filter(doc_ids[match_segments] > min_doc_ids[passage_ids])


def find_recurring_passages(
    words: Words, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and text index of one occurrence of each passage shared by multiple documents.

    A passage is a maximal run of windows that always occur together. Any occurrence of one of its windows implies the
    whole passage, so the automaton needs one pattern per run instead of one per window.
    """
    starts, text_idx = window_starts(words.offsets, window)
    hashes = reduce_windows(words.codes.astype(np.uint64), window)[starts]
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1

    def is_constant_per_group(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values[order], group_starts) == np.maximum.reduceat(
            values[order], group_starts
        )

    next_group_ids = np.append(
        np.where(text_idx[1:] == text_idx[:-1], group_ids[1:], _NO_WINDOW), _NO_WINDOW
    )
    group_sizes = np.bincount(group_ids)
    continues_run = (
        (next_group_ids != _NO_WINDOW)
        & is_constant_per_group(next_group_ids)[group_ids]
        & (group_sizes[group_ids] == group_sizes[next_group_ids])
    )
    recurring_windows = order[group_starts[~is_constant_per_group(doc_ids[text_idx])]]
    run_starts = recurring_windows[
        ~np.append(False, continues_run[:-1])[recurring_windows]
    ]
    run_ends = np.flatnonzero(~continues_run)
    return (
        starts[run_starts],
        run_ends[run_ends.searchsorted(run_starts)] - run_starts + window,
        text_idx[run_starts],
    )
