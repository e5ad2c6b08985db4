"""Write and read a corpus as compressed token ids in ``doc_id`` order.

Documents are range-partitioned and sorted, and each partition is split into shards. A shard contains one frequency
table built from all its token ids, the rANS blocks encoded with that table, and the id and length of each document.
Blocks end on document boundaries. Shards are stored as rows of uncompressed Parquet files, so Spark's output committer
makes task retries safe on any file system. A manifest with the start offset of each partition is written last.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from uncapped.llm.corpus import select_texts
from uncapped.llm.rans import (
    EncodedBlock,
    CorruptTokensError,
    FrequencyTable,
    encode_block,
)
from uncapped.llm.words import (
    TokenCache,
    Words,
    sizes_to_offsets,
    cache_per_worker,
    pack_token_ids,
    slice_bounds,
    iter_text_slices,
)
from uncapped.sources import files

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 23
SHARDS_PER_FILE = 8
FORMAT = "rans-token-shards/1"

_MANIFEST_FILE = "_manifest.json"
_SHARD_SCHEMA = "start long, n_tokens long, doc_ids array<long>, lengths array<long>, table binary, blocks array<binary>"
# Uncached words are joined with this separator and tokenized in long lines, at half the cost of one call per word.
_WORD_SEPARATOR = " \x01 "
_WORDS_PER_LINE = 256
_WHITESPACE_PROBE = " It's  one,\ttwo\n\n3 naïve\r\nwords .\x0b\x0cEnd "


class TextEncoder:
    """Encodes texts to the same ids as a ``tokenizers`` JSON definition would, without adding special tokens.

    If a probe string shows that the tokenizer discards whitespace, texts are encoded word by word through a cache.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ignores_whitespace = np.array_equal(
            self._each([_WHITESPACE_PROBE])[0], self._each(_WHITESPACE_PROBE.split())[0]
        )
        self.memo = TokenCache(self._word_ids) if ignores_whitespace else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return (
            self.memo.encode(Words.of(texts))
            if self.memo
            else self._each(texts.to_pylist())
        )

    def _each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        # A single-item batch runs on the task's own core and, unlike ``encode``, skips computing character offsets.
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(words), _WORDS_PER_LINE)
        ids, _ = self._each(
            _WORD_SEPARATOR.join([*words[start : start + _WORDS_PER_LINE], ""])
            for start in starts
        )
        separator_ids, _ = self._each([_WORD_SEPARATOR])
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            ids, offsets = self._each(words)
            return pa.ListArray.from_arrays(offsets, ids)
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order to a new directory.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a duplicate
    ``doc_id`` are all written, ordered deterministically by text hash. Other columns are dropped.
    """
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = sorted_df.mapInArrow(
        partial(_write_shards, encoder, end_id, block_tokens, shard_tokens),
        _SHARD_SCHEMA,
    )
    writer = shards_df.withColumn("range", F.spark_partition_id()).write.option(
        "maxRecordsPerFile", SHARDS_PER_FILE
    )
    writer.parquet(output_dir, mode="errorifexists", compression="none")

    range_sizes = dict(
        _read_shards(spark, output_dir).groupBy("range").sum("n_tokens").collect()
    )
    *range_starts, total_tokens = accumulate(
        (range_sizes.get(index, 0) for index in range(max(range_sizes, default=0) + 1)),
        initial=0,
    )
    manifest = {
        "format": FORMAT,
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "n_tokens": total_tokens,
    }
    files.write_marker(
        spark,
        f"{output_dir}/{_MANIFEST_FILE}",
        json.dumps({**manifest, "range_starts": range_starts}),
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode token files in parallel into ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A checksum mismatch fails the job.
    """
    manifest = json.loads(
        files.read_marker(spark, f"{input_dir}/{_MANIFEST_FILE}") or "{}"
    )
    if manifest.get("format") != FORMAT:
        raise ValueError(f"{input_dir} holds no finished token files.")
    shards_df = _read_shards(spark, input_dir)
    if (shards_df.agg(F.sum("n_tokens")).first()[0] or 0) != manifest["n_tokens"]:
        raise CorruptTokensError(
            f"The shards in {input_dir} do not add up to the manifest."
        )
    range_start = F.from_json(
        F.lit(json.dumps(manifest["range_starts"])), "array<bigint>"
    )[F.col("range")]
    rebased_df = shards_df.withColumn("start", range_start + F.col("start"))
    return rebased_df.mapInArrow(
        _decode_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, range int").parquet(input_dir)


def _write_shards(
    encoder: Callable[[], TextEncoder],
    end_id: int,
    block_tokens: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, start, end = [], 0, 0
    for batch in iter_text_slices(batches):
        ids, offsets = encoder().encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"].to_pylist(),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], end_id),
            )
        )
        end += len(ids) + len(batch)
        if end - start >= shard_tokens:
            yield _encode_shard(buffer, start, block_tokens)
            buffer, start = [], end
    if buffer:
        yield _encode_shard(buffer, start, block_tokens)


def _encode_shard(
    chunks: list[tuple[list, np.ndarray, np.ndarray]], start: int, block_tokens: int
) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*chunks)
    vocabulary_size = max(chunk.max() for chunk in ids) + 1
    frequency_table = FrequencyTable.from_counts(
        sum(np.bincount(chunk, minlength=vocabulary_size) for chunk in ids)
    )
    lengths, ids = np.concatenate(lengths), np.concatenate(ids)
    offsets = sizes_to_offsets(lengths)
    blocks = [
        ids[offsets[start_doc] : offsets[end_doc]]
        for start_doc, end_doc in slice_bounds(lengths, block_tokens)
    ]
    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [len(ids)],
            "doc_ids": pa.array(
                [list(chain.from_iterable(doc_ids))], pa.list_(pa.int64())
            ),
            "lengths": [lengths],
            "table": [frequency_table.to_bytes()],
            "blocks": [[encode_block(block, frequency_table) for block in blocks]],
        }
    )


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_struct_array() for batch in batches):
        frequency_table = FrequencyTable.from_bytes(shard["table"].as_py())
        offsets = sizes_to_offsets(shard["lengths"].values.to_numpy())
        start_doc = 0
        for block in shard["blocks"]:
            ids = EncodedBlock(block.as_py(), frequency_table).decode()
            end_doc = int(np.searchsorted(offsets, offsets[start_doc] + len(ids)))
            doc_offsets = offsets[start_doc : end_doc + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values[start_doc:end_doc],
                    "start": shard["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "token_ids": pack_token_ids(ids, doc_offsets - doc_offsets[0]),
                }
            )
            start_doc = end_doc
