"""Quality filtering by each document's perplexity under trigram models trained on trusted text in its language.

One model scores words, over the full trusted vocabulary, and a second scores word shapes. The models are stored in a
table of any size that is sharded by the trigrams' middle symbols and never broadcast. Each document batch sends every
shard a compressed packet of its trigrams and where they occur, the shard joins these with its own, and the partial
sums are aggregated by document. A packet lists a trigram once per document, so frequent trigrams do not cause skew.

Exact and near duplicates form a family, and families are hash-partitioned into two folds (the ``half`` column), each
with its own models. A document is scored by the other fold's models, which prevents leakage from trusted texts and
their near duplicates. Each family counts once in the models and in the quantiles, so a heavily duplicated text cannot
dominate the thresholds. The folds run sequentially, so only one fold's models and the packets for one chunk of its
documents are on disk at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, product
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.llm.alphabet import count_middle_symbols, extract_trigrams
from uncapped.llm.corpus import IdSet, select_texts, text_or_empty
from uncapped.llm.kneser_ney import ModelShard, estimate_model_parts
from uncapped.llm.near_duplicates import find_near_duplicate_groups
from uncapped.llm.packing import delta_encode, pack, unpack
from uncapped.llm.trigrams import (
    TrigramPartitioner,
    Trigrams,
    plan_shards,
    count_by_key,
)
from uncapped.llm.words import (
    Words,
    hash_pairs,
    offsets_to_parent_indices,
    release_memory,
    run_start_mask,
    splitmix64,
    slice_bounds,
    iter_text_slices,
)
from uncapped.operators.joins import lookup_join
from uncapped.operators.percentiles import aggregate_with_percentiles
from uncapped.session import configured
from uncapped.sources.scratch import materialize, materialize_step, scratch_scope

MIN_SHARDS = 16
# Upper bound on average trusted trigrams per shard, including duplicates. A task holds the distinct ones in memory.
TRIGRAMS_PER_SHARD = 1 << 21
# Packed bytes of a shard that a task unpacks at a time. Processing them takes about 40x as much memory.
BLOCK_BYTES = 1 << 19
# Bytes of text that a task extracts trigrams from at a time. Extraction takes about 25x as much memory.
BATCH_BYTES = 2 << 20
# Packets are about as large as their texts, so each fold is scored in chunks. Every chunk rereads the models.
NUM_CHUNKS = 2
# By default, texts are read and sent to Python in batches of tens of megabytes, each vectored read thread keeps an
# off-heap buffer of that size, and shuffle files remain until JVM garbage collection. These settings are meant for
# steps that materialize their results, so that no shuffle output is read again.
LOW_MEMORY_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.hadoop.vectored.io.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Perplexity column names, indexed by the ``reading`` column: 0 for words and 1 for word shapes.
SIGNALS = ("perplexity", "shape_perplexity")

_TEXT_KEY_COLUMNS = ["lang", "digest"]
# The ``part`` value that marks a packet of word counts. Shards pass these counts through unchanged.
_SIZES_KEY = "sizes"
_PARTIAL_SUMS_SCHEMA = (
    "doc_id long, reading long, log_probability double, n_words long, n_distinct int"
)


@dataclass(frozen=True)
class QualitySettings:
    """Each signal's thresholds are its lower and upper ``tail`` quantiles on held-out text, widened by ``margin``.

    Gibberish has higher perplexity than trusted text, and repetitive filler has lower. The ``margin`` factor avoids
    rejecting clean text when the trusted set is small or homogeneous. Short texts have higher variance, so deviations
    from the median are scaled by the square root of the length up to ``steady_words``, beyond which topic outweighs
    sampling noise. A text with at least ``varied_words`` distinct words is exempt from the lower threshold on word
    perplexity: it is predictable because it quotes trusted text, not because it is filler.
    """

    tail: float = 0.01
    margin: float = 1.25
    steady_words: int = 200
    varied_words: int = 200


class ShardedModels(NamedTuple):
    """Materialized model ``parts``, the number of ``shards``, and ``dealer``, which returns the trigram partitioner."""

    parts: DataFrame
    shards: int
    dealer: Callable[[], TrigramPartitioner]


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Score each document against ``trusted`` and flag whether it passes the quality filter.

    Returns one row per ``doc_id`` with ``lang``, ``n_words``, the ``SIGNALS``, their ``typical_``, ``min_`` and
    ``max_`` columns, and ``kept``. Other input columns are dropped.

    Both inputs must have ``doc_id``, ``text`` and ``lang``. The models and exact quantiles use every duplicate family
    in ``trusted``, represented by the text with the smallest id. A null language is treated as "". Texts that are null
    or have no words are rejected. A document is kept if there is too little trusted text to evaluate it. Rows that
    share an id, or have a null id, are evaluated together as one document under their minimum ``lang``.

    ``LOW_MEMORY_SPARK_CONF`` applies for the duration of the call, except for keys that the session already sets.
    """
    with configured(docs.sparkSession, LOW_MEMORY_SPARK_CONF):
        return materialize_step(
            docs.sparkSession,
            partial(_judge, _prepare_texts(docs), _prepare_texts(trusted), settings),
        )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return IdSet(evaluate_quality(docs, trusted, settings).filter("kept")).members(docs)


def train(texts: DataFrame) -> ShardedModels:
    """Train trigram models on ``text`` for each ``lang`` and ``half``. The input is scanned twice."""
    partial_counts = texts.mapInArrow(_count_symbols, "symbol long, count long")
    with scratch_scope():
        symbol_counts = materialize(
            partial_counts.groupBy("symbol").agg(F.sum("count").alias("count"))
        )
        num_shards, get_partitioner = plan_shards(
            symbol_counts, MIN_SHARDS, TRIGRAMS_PER_SHARD
        )
    schema = "shard long, payload binary"
    packets = texts.mapInArrow(partial(_training_packets, get_partitioner), schema)
    trigrams = packets.repartitionById(
        num_shards, F.col("shard").cast("int")
    ).mapInArrow(partial(_merge, get_partitioner), schema)
    parts = materialize_step(
        texts.sparkSession,
        lambda: estimate_model_parts(
            materialize(trigrams), num_shards, get_partitioner
        ),
    )
    return ShardedModels(parts, num_shards, get_partitioner)


def compute_perplexities(texts: DataFrame, models: ShardedModels) -> DataFrame:
    """Return ``lang``, ``n_words``, ``n_distinct`` and the ``SIGNALS`` per ``doc_id``, using the other fold's models.

    Perplexities cover all words and the end-of-text symbol. ``digest`` is set only for documents with a single distinct
    text and language.
    """
    return _compute_signals(
        _summarize_documents(texts), _log_probabilities(texts, models)
    )


def _log_probabilities(texts: DataFrame, models: ShardedModels) -> DataFrame:
    """Return ``n_words``, ``n_distinct`` and the total log probability for each of the ``SIGNALS`` per ``doc_id``."""
    num_replicas = max(
        texts.sparkSession.sparkContext.defaultParallelism // models.shards, 1
    )

    # A retried task may batch its rows differently, but it has the same documents, so they go to the same replica.
    cross_fold_texts = texts.withColumns(
        {"half": 1 - F.col("half"), "replica": F.spark_partition_id() % num_replicas}
    )
    schema = "shard long, replica int, payload binary, part string"
    packets = cross_fold_texts.mapInArrow(
        partial(_scoring_packets, models.dealer), schema
    )
    parts = models.parts.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    partitioned = parts.unionByName(packets).repartitionById(
        models.shards * num_replicas,
        (F.col("shard") * num_replicas + F.col("replica")).cast("int"),
    )
    partial_sums = partitioned.sortWithinPartitions(F.col("part").isNull()).mapInArrow(
        partial(_join_shard, models.dealer), _PARTIAL_SUMS_SCHEMA
    )
    totals = [
        F.sum(F.when(F.col("reading") == i, F.col("log_probability"))).alias(name)
        for i, name in enumerate(SIGNALS)
    ]
    return partial_sums.groupBy("doc_id").agg(*_word_count_aggregates(), *totals)


def _word_count_aggregates() -> list[Column]:
    return [F.sum("n_words").alias("n_words"), F.max("n_distinct").alias("n_distinct")]


def _summarize_documents(texts: DataFrame) -> DataFrame:
    has_single_text = (F.min("digest") == F.max("digest")) & (
        F.min("lang") == F.max("lang")
    )
    return texts.groupBy("doc_id").agg(
        F.min("lang").alias("lang"),
        F.when(has_single_text, F.min("digest")).alias("digest"),
        F.count("*").alias("n_texts"),
    )


def _compute_signals(summaries: DataFrame, log_probabilities: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` to the document summaries. A document with texts in both folds has two rows to sum."""
    n_words, signals = F.sum("n_words"), []
    for name in SIGNALS:
        total = F.sum(name)
        signals.append(
            F.when(
                (n_words > 0) & (total != 0),
                F.exp(-total / (n_words + F.sum("n_texts"))),
            ).alias(name)
        )
    summary_columns = [
        F.max(name).alias(name) for name in summaries.drop("doc_id", "n_texts").columns
    ]
    combined = summaries.unionByName(log_probabilities, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        *summary_columns, *_word_count_aggregates(), *signals
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    language = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    return select_texts(
        docs, language.alias("lang"), F.xxhash64(text_or_empty()).alias("digest")
    )


def _judge(docs: DataFrame, trusted: DataFrame, settings: QualitySettings) -> DataFrame:
    docs_with_fold, training_texts = _halved(docs, trusted)
    summaries = materialize(_summarize_documents(docs))
    # Calibrating the thresholds requires scores for all training texts, including those that are not in ``docs``.
    missing = training_texts.join(
        summaries.select(_TEXT_KEY_COLUMNS).distinct(), _TEXT_KEY_COLUMNS, "left_anti"
    )
    extra_tables = (
        []
        if missing.isEmpty()
        else [materialize(missing.withColumn("doc_id", F.xxhash64(*_TEXT_KEY_COLUMNS)))]
    )
    fold_steps = [
        partial(_score_fold, fold, [docs_with_fold, *extra_tables], training_texts)
        for fold in (0, 1)
    ]
    log_probabilities = reduce(
        DataFrame.union,
        [materialize_step(docs.sparkSession, step) for step in fold_steps],
    )
    scores, *extra_scores = (
        materialize(
            _compute_signals(
                summary, log_probabilities.filter(F.col("table") == table_index)
            )
        )
        for table_index, summary in enumerate(
            [summaries, *map(_summarize_documents, extra_tables)]
        )
    )
    trusted_scores = materialize(
        scores.dropDuplicates(_TEXT_KEY_COLUMNS).join(
            training_texts, _TEXT_KEY_COLUMNS, "left_semi"
        )
    )
    thresholds = _calibrate_thresholds(
        reduce(DataFrame.unionByName, extra_scores, trusted_scores), settings
    )

    threshold_columns = {}
    passes_filter = F.col("n_words") > 0
    for name in SIGNALS:
        median = F.col(f"typical_{name}")
        low = (
            median
            * F.exp(F.col(f"low_{name}") / _length_scale_factor(settings))
            / settings.margin
        )
        high = (
            median
            * F.exp(F.col(f"high_{name}") / _length_scale_factor(settings))
            * settings.margin
        )
        if name == "perplexity":
            low = F.when(F.col("n_distinct") < settings.varied_words, low)
        threshold_columns |= {
            f"typical_{name}": median,
            f"min_{name}": low,
            f"max_{name}": high,
        }
        passes_filter &= F.coalesce(F.col(name).between(low, high), F.lit(True))
    with_thresholds = lookup_join(
        scores, thresholds, ["lang"], "left", spread_by=["doc_id"]
    ).withColumns(threshold_columns)
    return with_thresholds.select(
        "doc_id",
        "lang",
        "n_words",
        *SIGNALS,
        *threshold_columns,
        passes_filter.alias("kept"),
    )


def _halved(docs: DataFrame, trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents and one trusted text per family and language, each with its family's fold in ``half``."""
    combined = docs.withColumn("table", F.lit(0)).union(
        trusted.withColumn("table", F.lit(1))
    )
    metadata = materialize(combined.drop("text"))
    families = materialize_step(
        docs.sparkSession, partial(_find_duplicate_families, docs, trusted, metadata)
    )
    family = F.coalesce("family", "digest")
    fold = F.pmod(family, F.lit(2))

    distinct_trusted = (
        metadata.filter(F.col("table") == 1)
        .groupBy("lang", "digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    by_family = distinct_trusted.join(families, "digest", "left").groupBy(
        "lang", family
    )
    min_per_family = by_family.agg(
        F.min(F.struct("doc_id", "digest", fold.alias("half"))).alias("least")
    )
    representatives = materialize(min_per_family.select("lang", "least.*"))
    candidate_texts = (
        IdSet(representatives).members(trusted).dropDuplicates(["lang", "digest"])
    )
    training_texts = materialize(
        candidate_texts.join(representatives.drop("doc_id"), ["lang", "digest"]),
        codec="zstd",
    )

    fold_overrides = materialize(families.filter(fold != F.pmod("digest", F.lit(2))))
    return (
        lookup_join(
            docs, fold_overrides, ["digest"], "left", spread_by=["doc_id"]
        ).withColumn("half", fold),
        training_texts,
    )


def _find_duplicate_families(
    docs: DataFrame, trusted: DataFrame, listed: DataFrame
) -> DataFrame:
    """Map each ``digest`` to its ``family``, the minimum digest of its near-duplicate group, omitting self-mappings."""
    min_per_digest = listed.groupBy("digest").agg(
        F.min(F.struct("table", "doc_id")).alias("least")
    )
    representatives = materialize(min_per_digest.select("least.*"))
    doc_texts, trusted_texts = (
        IdSet(representatives.filter(F.col("table") == i)).members(df)
        for i, df in enumerate([docs, trusted])
    )
    # Ids in the two tables may be unrelated, so texts are keyed by digest.
    groups = find_near_duplicate_groups(
        doc_texts.union(trusted_texts).withColumn("doc_id", F.col("digest"))
    )
    duplicates = groups.filter(~F.col("kept")).select("doc_id", "component_id")
    return duplicates.toDF("digest", "family").distinct()


def _score_fold(
    half: int, tables: Sequence[DataFrame], originals: DataFrame
) -> DataFrame:
    """Train on the other fold of ``originals`` and return this fold's log probabilities, tagged by ``table`` index."""
    models = train(originals.filter(F.col("half") != half))
    results = []
    for (table_index, texts), chunk_index in product(
        enumerate(tables), range(NUM_CHUNKS)
    ):
        chunk = texts.filter(
            (F.pmod(F.xxhash64("doc_id"), F.lit(NUM_CHUNKS)) == chunk_index)
            & (F.col("half") == half)
        )
        results.append(
            materialize(_log_probabilities(chunk, models)).withColumn(
                "table", F.lit(table_index)
            )
        )
    return reduce(DataFrame.union, results)


def _calibrate_thresholds(held_out: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute each signal's median (``typical_``) and scaled deviation quantiles (``low_``, ``high_``) per language."""
    medians = materialize(
        aggregate_with_percentiles(
            held_out, ["lang"], {name: {f"typical_{name}": 0.5} for name in SIGNALS}
        )
    )
    deviations = {
        name: F.log(F.col(name) / F.col(f"typical_{name}"))
        * _length_scale_factor(settings)
        for name in SIGNALS
    }
    scaled = materialize(
        lookup_join(held_out, medians, ["lang"], spread_by=["digest"]).withColumns(
            deviations
        )
    )
    tail_quantiles = {
        name: {f"low_{name}": settings.tail, f"high_{name}": 1 - settings.tail}
        for name in SIGNALS
    }
    return materialize(
        aggregate_with_percentiles(scaled, ["lang"], tail_quantiles).join(
            medians, "lang"
        )
    )


def _length_scale_factor(settings: QualitySettings) -> Column:
    return F.sqrt(F.least("n_words", F.lit(settings.steady_words)) + 1)


def _count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, limit=BATCH_BYTES):
        for symbols, counts in count_middle_symbols(batch):
            yield pa.record_batch({"symbol": symbols.view(np.int64), "count": counts})


def _training_packets(
    dealer: Callable[[], TrigramPartitioner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packets of distinct trigrams and their counts, separately for words and word shapes."""
    for batch in iter_text_slices(batches, limit=BATCH_BYTES):
        for trigrams, _ in extract_trigrams(batch, dealer().codes):
            indices, counts = count_by_key(trigrams.keys("second", "first", "third"))
            yield _build_count_packets(dealer(), trigrams.take(indices), counts)


def _merge(
    dealer: Callable[[], TrigramPartitioner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one shard's trigram counts in blocks, keeping all trigrams with the same middle symbol in one block."""
    release_memory()
    packets = [payload.as_py() for batch in batches for payload in batch["payload"]]
    packet_ranges = list(
        slice_bounds(np.fromiter(map(len, packets), np.int64), BLOCK_BYTES)
    )
    blocks = defaultdict(list)
    for start, end in packet_ranges:
        trigrams, counts = _concat_packets(packets[start:end])
        block_ids = (splitmix64(trigrams.keys("second")) >> 32) % len(packet_ranges)
        for block_id in np.unique(block_ids):
            block_indices = np.flatnonzero(block_ids == block_id)
            blocks[block_id].append(
                trigrams.take(block_indices).packed(counts[block_indices])
            )
    packets.clear()
    while blocks:
        trigrams, counts = _concat_packets(blocks.popitem()[1])
        indices, counts = count_by_key(
            trigrams.keys("second", "first", "third"), counts
        )
        trigrams = trigrams.take(indices)
        yield _build_count_packets(dealer(), trigrams, counts)


def _concat_packets(packets: list[bytes]) -> tuple[Trigrams, np.ndarray]:
    unpacked = [
        (*trigrams, counts) for trigrams, counts in map(Trigrams.unpacked, packets)
    ]
    *columns, counts = map(np.concatenate, zip(*unpacked))
    return Trigrams(*columns), counts


def _build_count_packets(
    dealer: TrigramPartitioner, trigrams: Trigrams, counts: np.ndarray
) -> pa.RecordBatch:
    payloads = {
        shard: trigrams.take(indices).packed(counts[indices])
        for shard, indices in dealer.deal(trigrams, trigrams.first)
    }
    return pa.record_batch(
        {"shard": list(payloads), "payload": list(payloads.values())}
    )


def _scoring_packets(
    dealer: Callable[[], TrigramPartitioner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packets of each document's distinct word or shape trigrams, with their counts and the document's index.

    Each batch also yields one packet of word counts, so that no other step has to tokenize the texts.
    """

    def build_packet_batch(
        batch: pa.RecordBatch, payloads: dict[int, bytes], part: str | None = None
    ) -> pa.RecordBatch:
        replicas, parts = (
            pa.repeat(value, len(payloads))
            for value in (batch["replica"][0], pa.scalar(part, "string"))
        )
        columns = [list(payloads), replicas, list(payloads.values()), parts]
        return pa.record_batch(columns, ["shard", "replica", "payload", "part"])

    for batch in iter_text_slices(batches, limit=BATCH_BYTES):
        ids = batch["doc_id"].fill_null(0).to_numpy()
        is_null_id = np.asarray(batch["doc_id"].is_null())
        words = Words.of(batch["text"])
        sizes_payload = pack(
            delta_encode(ids),
            is_null_id,
            np.diff(words.offsets),
            _count_distinct_words(words),
        )
        yield build_packet_batch(
            batch, {crc32(sizes_payload) % dealer().shards: sizes_payload}, _SIZES_KEY
        )
        for signal_index, (trigrams, row_indices) in enumerate(
            extract_trigrams(batch, dealer().codes, words)
        ):
            indices, counts = count_by_key(
                hash_pairs(
                    trigrams.keys("second", "first", "third"),
                    row_indices.view(np.uint64),
                )
            )
            indices, counts = _sort_by_position(indices, counts, len(row_indices))
            distinct_trigrams, row_indices, payloads = (
                trigrams.take(indices),
                row_indices[indices],
                {},
            )
            for shard, shard_indices in dealer().deal(
                distinct_trigrams, row_indices.view(np.uint64)
            ):
                in_packet = np.zeros(len(batch), bool)
                rows = row_indices[shard_indices]
                in_packet[rows] = True
                row_deltas = delta_encode((in_packet.cumsum() - 1)[rows]).view(np.int64)
                row_deltas += (row_deltas < 0) * in_packet.sum()
                id_columns = delta_encode(ids[in_packet]), is_null_id[in_packet]
                payloads[shard] = distinct_trigrams.take(shard_indices).packed(
                    counts[shard_indices], row_deltas, *id_columns, [signal_index]
                )
            yield build_packet_batch(batch, payloads)


def _sort_by_position(
    indices: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``indices`` along with their counts, because columns are read much faster in ascending index order."""
    dense_counts = np.zeros(size, counts.dtype)
    dense_counts[indices] = counts
    indices = np.flatnonzero(dense_counts > 0)
    return indices, dense_counts[indices]


def _count_distinct_words(words: Words) -> np.ndarray:
    occurrences = np.sort(offsets_to_parent_indices(words.offsets) << 32 | words.codes)
    return np.bincount(
        occurrences[run_start_mask(occurrences)] >> 32, minlength=len(words.offsets) - 1
    )


def _join_shard(
    dealer: Callable[[], TrigramPartitioner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one shard's model parts, which must arrive first, then score its trigram packets as they stream in."""
    release_memory()
    parts, model_shard = defaultdict(list), None
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        if row["part"].as_py() == _SIZES_KEY:
            id_deltas, is_null_id, n_words, n_distinct = unpack(row["payload"].as_py())
            yield _build_partial_sums_batch(
                id_deltas,
                is_null_id,
                n_words=n_words.view(np.int64),
                n_distinct=n_distinct.astype(np.int32),
            )
            continue
        if row["part"].is_valid:
            parts[row["part"].as_py()].append(row["payload"].as_py())
            continue
        if model_shard is None:
            model_shard = ModelShard(parts, dealer())
            parts.clear()
            release_memory()
        trigrams, counts, row_deltas, id_deltas, is_null_id, signal_index = (
            Trigrams.unpacked(row["payload"].as_py())
        )
        row_indices = (row_deltas.cumsum() % len(id_deltas)).astype(np.int64)
        sums = np.bincount(row_indices, model_shard.weights(trigrams) * counts)
        yield _build_partial_sums_batch(
            id_deltas,
            is_null_id,
            reading=signal_index.view(np.int64).repeat(len(sums)),
            log_probability=sums,
        )


def _build_partial_sums_batch(
    id_deltas: np.ndarray, is_null_id: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per document in a packet, with nulls for any column not supplied in ``columns``."""
    column_types = {
        "reading": pa.int64(),
        "log_probability": pa.float64(),
        "n_words": pa.int64(),
        "n_distinct": pa.int32(),
    }
    ids = pa.array(id_deltas.cumsum().view(np.int64), mask=is_null_id > 0)
    return pa.record_batch(
        {"doc_id": ids}
        | {name: pa.nulls(len(ids), dtype) for name, dtype in column_types.items()}
        | columns
    )
