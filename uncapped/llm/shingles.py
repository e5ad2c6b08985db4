"""Word shingle sets and similarity sketches for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uncapped.llm.words import (
    Words,
    reduce_windows,
    hash_pairs,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    splitmix64,
    window_starts,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
# The low bits of a hash select the bin. The other bits give its rank in that bin, prefixed by a round number this wide.
_BIN_BITS = 16


class ShingleSets(NamedTuple):
    """The sorted, distinct shingles of each text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int, exact: bool = False) -> "ShingleSets":
        """Build shingle sets from ASCII-lowercased texts. A text with fewer than ``width`` words is a single shingle.

        Shingles are 64-bit hashes or, if ``exact``, collision-free ids that are only comparable within this call.
        """
        words = Words.of(pc.ascii_lower(texts))
        symbols = words.codes.astype(np.uint64) + 1 if exact else words.hashes()
        word_counts = np.diff(words.offsets)
        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        symbols = np.insert(symbols, np.repeat(words.offsets[1:], padding), 0)
        starts, text_indices = window_starts(
            sizes_to_offsets(word_counts + padding), width
        )
        values = reduce_windows(
            symbols, width, _factorize_pairs if exact else hash_pairs
        )[starts]
        for text_shingles in np.split(
            values, np.flatnonzero(run_start_mask(text_indices))
        ):
            text_shingles.sort()
        distinct_mask = run_start_mask(text_indices, values)
        return cls(
            values[distinct_mask],
            sizes_to_offsets(
                np.bincount(text_indices[distinct_mask], minlength=len(texts))
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.offsets)

    def one(self, text_index: int) -> np.ndarray:
        """Return the shingles of the text at ``text_index``."""
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def overlap(self, left_index: int, right_index: int) -> int:
        """Return the number of shingles that two texts share."""
        return len(
            np.intersect1d(
                self.one(left_index), self.one(right_index), assume_unique=True
            )
        )

    def sketches(self, num_bins: int) -> np.ndarray:
        """Return a sketch of ``num_bins`` values per text.

        Two sketches match in each bin with probability equal to the Jaccard similarity of their sets.

        Implements Fast Similarity Sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes every shingle
        into a bin, which keeps the minimum value from the earliest round. After ``num_bins`` rounds, one extra round
        per bin assigns all shingles to that bin, so even a singleton set fills every bin. The fraction of matching bins
        satisfies Chernoff bounds, as with independent MinHash values, but a long text needs only one or two rounds.
        """
        sketch = np.full((len(self.sizes), num_bins), _EMPTY_BIN, np.uint64)
        shingles = self.values
        text_indices = offsets_to_parent_indices(self.offsets)
        is_active = self.sizes > 0
        for round_index, seed in enumerate(
            splitmix64(np.arange(2 * num_bins, dtype=np.uint64))
        ):
            if not len(shingles):
                break
            hashes = splitmix64(shingles ^ seed)
            bin_indices = (
                (hashes % (1 << _BIN_BITS)).astype(np.int64) * num_bins >> _BIN_BITS
                if round_index < num_bins
                else round_index - num_bins
            )
            ranks = (hashes >> _BIN_BITS) | np.uint64(round_index << (64 - _BIN_BITS))
            np.minimum.at(
                sketch.reshape(-1), text_indices * num_bins + bin_indices, ranks
            )
            is_active[is_active] = (sketch[is_active] == _EMPTY_BIN).any(axis=1)
            shingle_mask = is_active[text_indices]
            shingles = shingles[shingle_mask]
            text_indices = text_indices[shingle_mask]
        return sketch


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array((left << 32) | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )
