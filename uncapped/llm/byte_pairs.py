"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each partition.

Texts are pre-tokenized into words with the vocabulary's pattern, and each distinct word is exploded into one row per
byte. A recursive query joins these rows with the merge table and merges each word's leftmost lowest-rank pair until no
mergeable pair remains. Decoding joins token ids to their bytes and concatenates them with an ordered aggregation.
Neither direction requires a shuffle.
"""

import base64
import heapq
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.llm.corpus import text_or_empty
from uncapped.llm.words import (
    TokenCache,
    Words,
    byte_sizes,
    from_raw_bytes,
    sizes_to_offsets,
    cache_per_worker,
    offsets_to_parent_indices,
    pack_token_ids,
    to_raw_bytes,
    slice_bounds,
    iter_value_slices,
)

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use a heap instead.
LONG_WORD_BYTES = 128
# Input rows per query, which bounds DuckDB's memory usage.
QUERY_ROWS = 1 << 17
# Bytes a task encodes or decodes per batch. Kept small because the database and word caches use most of its memory.
CODEC_BATCH_BYTES = 1 << 20
WORD_CACHE_SIZE = 600_000

CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next_token, cuts.id AS merged
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.digits = cuts.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = cuts.digits[cut + 1:]
"""

# A token's id is its rank. The low 16 bits of `choice` hold the position, so min() picks the leftmost lowest-rank pair.
MERGE_WORDS_SQL = """
WITH RECURSIVE spelling(word, position, token, next_token, is_final) AS (
    SELECT word, position, token, next_token, false FROM letters
    UNION ALL
    SELECT
        word,
        CASE WHEN position > place THEN position - 1 ELSE position END,
        CASE WHEN position = place + 1 THEN merged ELSE token END,
        CASE WHEN position = place - 1 THEN merged ELSE next_token END,
        place IS NULL
    FROM spelling
    LEFT JOIN (
        SELECT word, (choice >> 16)::INTEGER AS merged, (choice & 65535)::INTEGER AS place
        FROM (
            SELECT word, min(merged::BIGINT * 65536 + position) AS choice
            FROM spelling JOIN merges USING (token, next_token)
            WHERE NOT is_final
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND position IS DISTINCT FROM place
)
SELECT word, token FROM spelling WHERE is_final ORDER BY word, position
"""

DECODE_TOKENS_SQL = """
SELECT count(digits) = count(*) AS is_known, unhex(string_agg(digits, '' ORDER BY position)) AS bytes
FROM tokens LEFT JOIN vocabulary USING (id)
GROUP BY run
ORDER BY run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which must contain all 256 single-byte tokens."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary.")
    return ranks


def encode_texts(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column with each text's token ids, packed as little-endian unsigned 32-bit integers.

    No special tokens are used. Null or empty text produces no tokens. Rows are encoded independently, so document
    ids and duplicate rows do not affect the result.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, BytePairCodec, read_ranks(ranks_file), pattern
    )

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_codec().encode, iter_value_slices(batches, CODEC_BATCH_BYTES))

    return docs.withColumn("token_ids", encode(text_or_empty()))


def decode_tokens(df: DataFrame, ranks_file: str) -> DataFrame:
    """Add a ``decoded`` column with the bytes for ``token_ids``. Null decodes as empty; an unknown id fails the job."""
    get_codec = cache_per_worker(df.sparkSession, BytePairCodec, read_ranks(ranks_file))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_codec().decode, iter_value_slices(batches, CODEC_BATCH_BYTES))

    return df.withColumn("decoded", decode(F.coalesce("token_ids", F.lit(b""))))


def encode_and_decode(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Equivalent to ``encode_texts`` followed by ``decode_tokens``, with one Python worker per task instead of two."""
    get_codec = cache_per_worker(
        docs.sparkSession, BytePairCodec, read_ranks(ranks_file), pattern
    )

    @F.arrow_udf("token_ids binary, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in map(
            get_codec().encode, iter_value_slices(batches, CODEC_BATCH_BYTES)
        ):
            yield pa.StructArray.from_arrays(
                [token_ids, get_codec().decode(token_ids)], ["token_ids", "decoded"]
            )

    result = round_trip(text_or_empty())
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


class BytePairCodec:
    """BPE codec backed by an in-process DuckDB database, which is single-threaded because each task has one core."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.memo = TokenCache(self._phrase_ids, WORD_CACHE_SIZE)
        self.word_memo = TokenCache(self._word_ids, WORD_CACHE_SIZE)
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = {
            "id": pa.array(ranks.values(), pa.int32()),
            "digits": [token.hex() for token in ranks],
        }
        self.database.from_arrow(pa.table(vocabulary)).create("vocabulary")
        self.database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return pack_token_ids(*self.memo.encode(self._phrases(texts)))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to bytes, reassembling texts that span multiple query batches."""
        data, offsets = to_raw_bytes(packed_ids)
        token_ids = data.view("<i4")
        text_indices = offsets_to_parent_indices(offsets // 4)
        chunks = [np.empty(0, np.uint8)]
        sizes = np.zeros(len(packed_ids), np.int64)
        for start in range(0, len(token_ids), QUERY_ROWS):
            batch = slice(start, start + QUERY_ROWS)
            tokens = {
                "run": text_indices[batch],
                "position": np.arange(len(token_ids[batch]), dtype=np.int32),
                "id": token_ids[batch],
            }
            result = self._query(DECODE_TOKENS_SQL, "tokens", tokens)
            if not result["is_known"].to_numpy().all():
                raise ValueError("A token id is not in the vocabulary.")
            decoded = result["bytes"].combine_chunks()
            sizes[np.flatnonzero(np.bincount(text_indices[batch]))] += byte_sizes(
                decoded
            )
            chunks.append(to_raw_bytes(decoded)[0])
        return from_raw_bytes(
            np.concatenate(chunks), sizes_to_offsets(sizes), pa.binary()
        )

    def _phrases(self, texts: pa.Array) -> Words:
        """Split texts at guaranteed boundaries of the default pattern, so the regex only runs on distinct phrases."""
        data, offsets = to_raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern.pattern == SPLIT_PATTERN:
            is_visible = (data > 0x20) & (data < 0x7F)
            is_space = data == 0x20
            is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == 0x0A))
            is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_raw_bytes(data, boundaries, pa.string()).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _phrase_ids(self, phrases: pa.Array) -> pa.ListArray:
        word_lists = list(
            map(self.pattern.findall, phrases.to_numpy(zero_copy_only=False))
        )
        encoded = pa.array(
            list(chain.from_iterable(word_lists)), pa.string()
        ).dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(np.fromiter(map(len, word_lists), np.int64)),
        )
        token_ids, offsets = self.word_memo.encode(words)
        return pa.ListArray.from_arrays(offsets, token_ids)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. A word in the vocabulary is a single token, even if no merges produce it."""
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_token = np.fromiter(
            map(self.ranks.__contains__, word_bytes), bool, len(words)
        )
        use_sql = ~is_token & (byte_sizes(words) <= LONG_WORD_BYTES)
        sql_words = words.filter(use_sql)
        sql_results = [
            self._merge(sql_words[start:end])
            for start, end in slice_bounds(byte_sizes(sql_words), QUERY_ROWS)
        ]
        heap_results = [
            merge_with_heap(word, self.ranks) for word in word_bytes[~use_sql]
        ]
        order = np.concatenate([np.flatnonzero(use_sql), np.flatnonzero(~use_sql)])
        return pa.concat_arrays(
            [*sql_results, pa.array(heap_results, pa.list_(pa.int32()))]
        ).take(np.argsort(order))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_raw_bytes(words)
        word_indices = offsets_to_parent_indices(offsets).astype(np.int32)
        tokens = self.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        byte_tokens = {
            "word": word_indices,
            "position": positions,
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(MERGE_WORDS_SQL, "letters", byte_tokens)
        sizes = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), merged["token"].combine_chunks()
        )

    def _query(
        self, statement: str, table_name: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        self.database.register(table_name, pa.table(columns))
        return self.database.sql(statement).to_arrow_table()


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as the recursive query, in ``O(n log n)`` time for a word of ``n`` bytes."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(start: int | None, middle: int, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for middle in range(1, len(word)):
        push_candidate(middle - 1, middle, middle + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), start, end)
            push_candidate(start, end, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
