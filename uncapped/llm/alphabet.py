"""Encode text as 64-bit symbols for the language models, in two representations: words and word shapes.

A word shape captures case, digits and punctuation: ``Paris,`` becomes ``Aa,`` and ``BUY!!`` becomes ``A!!``. Words
indicate whether a text matches its language. Shapes capture writing style, even for words that are missing from the
reference corpus.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uncapped.llm.kneser_ney import BOUNDARY_SYMBOL
from uncapped.llm.trigrams import Trigrams
from uncapped.llm.words import (
    Words,
    reduce_windows,
    from_raw_bytes,
    hash_pairs,
    hash_values,
    sizes_to_offsets,
    to_raw_bytes,
    run_start_mask,
    splitmix64,
    window_starts,
)

# Once a word occurs this many times in a row, it gets a dedicated shape, as its normal one would hide the repetition.
REPETITION_WORDS = 8
REPETITION_SYMBOL = BOUNDARY_SYMBOL + 1

# Shape placeholders for runs of lowercase or caseless letters, uppercase letters, and digits.
_SHAPE_REPLACEMENTS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "9"),
)
_ASCII_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"9" * 10
)


def extract_trigrams(
    batch: pa.RecordBatch,
    remap_symbols: Callable[[np.ndarray], np.ndarray] = np.asarray,
    words: Words | None = None,
) -> Iterator[tuple[Trigrams, np.ndarray]]:
    """Yield all trigrams of ``text`` with their row indices, first for words and then for word shapes.

    Each representation has one model per ``lang`` and ``half`` (0 or 1). ``remap_symbols`` optionally maps symbols to
    other ids. Pass ``words`` if the texts are already tokenized.
    """
    words = words or Words.of(batch["text"])
    lang_hashes = hash_values(batch["lang"])
    folds = batch["half"].to_numpy().astype(np.uint64)
    pad_positions = np.concatenate(
        [words.offsets[:-1], words.offsets[:-1], words.offsets[1:]]
    )
    starts, row_indices = window_starts(
        words.offsets + 3 * np.arange(len(words.offsets)), 3
    )
    for representation, (symbols, symbol_indices) in enumerate(
        _encode_word_symbols(words)
    ):
        model_ids = splitmix64(hash_pairs(lang_hashes, folds + 2 * representation))
        padded = remap_symbols(symbols)[np.insert(symbol_indices, pad_positions, -1)]
        yield Trigrams(
            model_ids[row_indices],
            padded[starts],
            padded[1:][starts],
            padded[2:][starts],
        ), row_indices


def count_middle_symbols(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each representation of ``text``, yield its symbols and how often each is the middle symbol of a trigram."""
    for symbols, symbol_indices in _encode_word_symbols(Words.of(batch["text"])):
        counts = np.bincount(symbol_indices, minlength=len(symbols))
        counts[-1] = len(batch)
        yield symbols[counts > 0], counts[counts > 0]


def _encode_word_symbols(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each representation, yield its symbol table (boundary symbol last) and each word's index into it."""
    yield np.append(
        hash_values(words.vocabulary), np.uint64(BOUNDARY_SYMBOL)
    ), words.codes

    shapes = _compute_word_shapes(words.vocabulary)
    shape_indices = shapes.indices.to_numpy()[words.codes]
    is_repeat = np.append(False, words.codes[1:] == words.codes[:-1])
    is_repeat[words.offsets[words.offsets < len(is_repeat)]] = False
    repeat_positions = (
        np.flatnonzero(reduce_windows(is_repeat, REPETITION_WORDS - 1, np.logical_and))
        + REPETITION_WORDS
        - 2
    )
    shape_indices[repeat_positions] = len(shapes.dictionary)
    yield np.append(
        hash_values(shapes.dictionary),
        np.array([REPETITION_SYMBOL, BOUNDARY_SYMBOL], np.uint64),
    ), shape_indices


def _compute_word_shapes(vocabulary: pa.Array) -> pa.DictionaryArray:
    """Return each word's shape. ASCII runs are collapsed bytewise first, so the regexes see few distinct values."""
    data, offsets = to_raw_bytes(vocabulary)
    translated = np.frombuffer(data.tobytes().translate(_ASCII_SHAPE_TABLE), np.uint8)
    keep_mask = run_start_mask(translated) | ~np.logical_or.reduce(
        [translated == placeholder for placeholder in b"aA9"]
    )
    keep_mask[offsets[offsets < len(keep_mask)]] = True
    collapsed = from_raw_bytes(
        translated[keep_mask], sizes_to_offsets(keep_mask)[offsets], pa.string()
    ).dictionary_encode()
    shapes = collapsed.dictionary
    for pattern, placeholder in _SHAPE_REPLACEMENTS:
        shapes = pc.replace_substring_regex(shapes, pattern, placeholder)
    return shapes.dictionary_encode().take(collapsed.indices)
