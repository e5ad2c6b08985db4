import math
import random
import re
import string
import time
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import Stopped, assert_same_rows, collect_sorted_rows, stage_metrics
from uncapped.llm import quality, queries
from uncapped.llm.alphabet import REPETITION_SYMBOL, extract_trigrams
from uncapped.llm.kneser_ney import (
    BOUNDARY_SYMBOL,
    FALLBACK_DISCOUNTS,
    ModelShard,
    _LookupTable,
)
from uncapped.llm.near_duplicates import find_near_duplicate_groups
from uncapped.llm.packing import pack, unpack
from uncapped.llm.trigrams import TrigramPartitioner, Trigrams, sort_hashes
from uncapped.sources.scratch import materialize


def build_trigrams(symbols: list) -> list[tuple]:
    padded = [BOUNDARY_SYMBOL, BOUNDARY_SYMBOL, *symbols, BOUNDARY_SYMBOL]
    return list(zip(padded, padded[1:], padded[2:]))


def encode_symbols(texts: list[str]) -> list[list[list[int]]]:
    """Return each text's symbols, including the end boundary, for each representation (words and word shapes)."""
    batch = pa.record_batch(
        {"text": texts, "lang": ["en"] * len(texts), "half": [1] * len(texts)}
    )
    return [
        [trigrams.third[row_indices == i].tolist() for i in range(len(texts))]
        for trigrams, row_indices in extract_trigrams(batch)
    ]


def load_trusted_texts(data_dir: str, language: str) -> list[str]:
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    return list(docs[(docs["quality"] == 1) & (docs["lang"] == language)]["text"])


def evaluate_quality_by_kind(
    spark, trusted_texts: list[str], **texts_by_kind: list[str]
):
    """Evaluate the texts and group the results by kind. Trusted texts are assigned IDs independently of them."""
    rows = pd.DataFrame(
        [(kind, text) for kind, texts in texts_by_kind.items() for text in texts],
        columns=["kind", "text"],
    )
    input_dfs = (
        documents(spark, list(enumerate(texts)))
        for texts in (rows["text"], trusted_texts)
    )
    return (
        quality.evaluate_quality(*input_dfs)
        .toPandas()
        .join(rows, on="doc_id")
        .groupby("kind")
    )


def build_reference_model(trigrams: list[tuple], n_symbols: int):
    """Build a textbook interpolated modified Kneser-Ney model as a function from an n-gram to its probability."""
    counts = {3: Counter(trigrams)}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    totals = Counter()
    backoff_mass = Counter()
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for count in (1, 2, 3):
            is_defined = n[count] and n[1] + n[2]
            discount = (
                count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
                if is_defined
                else 0
            )
            discounts[order, count] = (
                discount if 0 < discount < count else FALLBACK_DISCOUNTS[count - 1]
            )
        for ngram, count in ngram_counts.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[order, min(count, 3)]

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / n_symbols
        backoff_prob = probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        history = ngram[:-1]
        discounted_count = count - discounts[len(ngram), min(count, 3)] if count else 0
        return (
            (discounted_count + backoff_mass[history] * backoff_prob) / totals[history]
            if totals[history]
            else backoff_prob
        )

    return probability


def test_sharded_scoring_matches_reference_model(
    spark, small_dir, monkeypatch, no_broadcast
):
    monkeypatch.setattr(quality, "MIN_SHARDS", 3)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(4)
    texts = quality._prepare_texts(docs).withColumn("half", F.pmod("digest", F.lit(2)))
    actual = quality.compute_perplexities(
        texts, quality.train(texts.filter("doc_id % 3 > 0"))
    ).collect()

    rows = texts.collect()
    words = [words_of(row.text) for row in rows]
    shapes = [symbols[:-1] for symbols in encode_symbols([row.text for row in rows])[1]]
    for signal, sequences in zip(quality.SIGNALS, [words, shapes]):
        training_trigrams, reference_models = defaultdict(list), {}
        for row, symbols in zip(rows, sequences):
            if row.doc_id % 3 > 0:
                training_trigrams[row.lang, row.half] += build_trigrams(symbols)
        for model_key, trigrams in training_trigrams.items():
            vocabulary = {trigram[2] for trigram in trigrams} | {None}
            reference_models[model_key] = build_reference_model(
                trigrams, len(vocabulary)
            )
            for history in (trigrams[0][:2], trigrams[50][:2]):
                assert sum(
                    reference_models[model_key]((*history, word)) for word in vocabulary
                ) == pytest.approx(1)
        expected = {}
        for row, symbols in zip(rows, sequences):
            log_probs = [
                math.log(reference_models[row.lang, 1 - row.half](trigram))
                for trigram in build_trigrams(symbols)
            ]
            expected[row.doc_id] = math.exp(-np.mean(log_probs))
        assert {row.doc_id: row[signal] for row in actual} == pytest.approx(
            expected, rel=1e-5
        )


def test_scores_are_independent_of_shard_count_and_short_code_assignment(
    spark, monkeypatch
):
    docs = documents(
        spark,
        [
            (n, generate_random_text(n, 300, vocabulary=10 + 20 * n), "en")
            for n in range(30)
        ],
    )
    texts = quality._prepare_texts(docs).withColumn("half", F.pmod("doc_id", F.lit(2)))
    monkeypatch.setattr(quality, "MIN_SHARDS", 1)
    expected = quality.compute_perplexities(texts, quality.train(texts)).toPandas()
    monkeypatch.setattr(quality, "MIN_SHARDS", 70)
    monkeypatch.setattr("uncapped.llm.trigrams.SHORT_CODES", 20)
    assert_same_rows(
        quality.compute_perplexities(texts, quality.train(texts)), expected
    )


def test_multi_block_shard_scores_match_many_small_shards(spark, monkeypatch):
    docs = documents(
        spark,
        [(n, generate_random_text(n, 2000, vocabulary=500), "en") for n in range(300)],
    )
    texts = quality._prepare_texts(docs).withColumn("half", F.pmod("doc_id", F.lit(2)))
    expected = quality.compute_perplexities(texts, quality.train(texts)).toPandas()
    monkeypatch.setattr(quality, "MIN_SHARDS", 1)
    models = quality.train(texts)
    assert models.parts.filter("part = 'trigrams'").count() > models.shards
    assert_same_rows(quality.compute_perplexities(texts, models), expected)


def test_large_shard_is_never_fully_unpacked_in_memory():
    rng = np.random.default_rng(1)
    packet_size = 20_000
    n_packets = 100
    partitioner = TrigramPartitioner(np.zeros(0, np.uint64), np.zeros(0), shards=1)
    ones = np.ones(packet_size, np.uint64)
    symbols = (
        rng.integers(0, 1000, (3, packet_size), np.uint64) for _ in range(n_packets)
    )
    packets = pa.record_batch(
        {
            "payload": [
                Trigrams(ones, a, np.sort(b), c).packed(ones) for a, b, c in symbols
            ]
        }
    )
    tracemalloc.start()
    try:
        blocks = [
            block.as_py()
            for batch in quality._merge(lambda: partitioner, [packets])
            for block in batch["payload"]
        ]
        assert tracemalloc.get_traced_memory()[1] < 30 * packet_size * n_packets
        ModelShard({"trigrams": blocks}, partitioner)
        assert tracemalloc.get_traced_memory()[1] < 60 * packet_size * n_packets
    finally:
        tracemalloc.stop()
    assert (
        sum(counts.sum() for _, counts in map(Trigrams.unpacked, blocks))
        == packet_size * n_packets
    )


@pytest.mark.parametrize("step", ["_training_packets", "_scoring_packets"])
def test_packing_large_batch_has_bounded_peak_memory(step):
    texts = [generate_random_text(n, 1000, vocabulary=5000) for n in range(800)]
    zeros = [0] * len(texts)
    batch = pa.record_batch(
        {
            "doc_id": zeros,
            "text": texts,
            "lang": ["en"] * 800,
            "half": zeros,
            "replica": zeros,
        }
    )
    partitioner = TrigramPartitioner(np.zeros(0, np.uint64), np.zeros(0), shards=16)
    tracemalloc.start()
    try:
        assert sum(map(len, getattr(quality, step)(lambda: partitioner, [batch])))
        assert tracemalloc.get_traced_memory()[1] < 75 << 20
    finally:
        tracemalloc.stop()


def test_evaluation_uses_small_arrow_batches_cleans_up_shuffle_files_and_restores_conf(
    spark, monkeypatch
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def check_and_stop(docs, *_):
        existing_files = list_shuffle_files()
        deadline = time.monotonic() + 10
        batch_sizes_df = materialize(
            docs.repartition(1).mapInArrow(measure_batch_sizes, "size long")
        )
        assert max(row.size for row in batch_sizes_df.collect()) < 3 << 20
        while list_shuffle_files() - existing_files:
            assert time.monotonic() < deadline
            time.sleep(0.1)
        raise Stopped

    monkeypatch.setattr(quality, "_judge", check_and_stop)
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 2500) AS text", "'en' AS lang"
    )
    original_conf = spark.conf.getAll
    with pytest.raises(Stopped):
        quality.evaluate_quality(docs, docs)
    assert spark.conf.getAll == original_conf


def test_folds_train_sequentially_and_match_joint_training_scores(spark, monkeypatch):
    def assign_folds(*dfs):
        return tuple(
            texts.withColumn("half", F.pmod("digest", F.lit(2))) for texts in dfs
        )

    def train_spy(texts, original_train=quality.train):
        trained_folds.append(collect_sorted_rows(texts.select("half").distinct()))
        return original_train(texts)

    docs = documents(
        spark,
        [
            (n % 25 or None, generate_random_text(n, 60, vocabulary=9), "en")
            for n in range(40)
        ],
    )
    trained_folds = []
    (texts,) = assign_folds(quality._prepare_texts(docs))
    assert texts.select("doc_id", "half").distinct().count() > 25
    expected = quality.compute_perplexities(texts, quality.train(texts)).select(
        "doc_id", "n_words", *quality.SIGNALS
    )
    monkeypatch.setattr(quality, "_halved", assign_folds)
    monkeypatch.setattr(quality, "train", train_spy)
    assert_same_rows(
        quality.evaluate_quality(docs, docs).select(expected.columns), expected
    )
    assert trained_folds == [[(1,)], [(0,)]]


def test_training_shuffle_and_output_bytes_per_word_are_bounded(spark):
    docs = documents(
        spark,
        [(n, generate_random_text(n, 2000, vocabulary=500), "en") for n in range(200)],
    )
    texts = quality._prepare_texts(docs).withColumn("half", F.pmod("doc_id", F.lit(2)))
    with stage_metrics(spark) as stages:
        quality.train(texts)
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 20 * 200 * 2000
    )


def test_fold_is_scored_in_chunks_covering_each_document_exactly_once(
    spark, monkeypatch
):
    def score_spy(texts, models, original_score=quality._log_probabilities):
        chunks.append([doc_id for (doc_id,) in collect_sorted_rows(texts, "doc_id")])
        return original_score(texts, models)

    rows = [
        (n, generate_random_text(n, 20 + n, vocabulary=30), "en") for n in range(200)
    ]
    chunks = []
    texts = quality._prepare_texts(documents(spark, rows)).withColumn(
        "half", F.pmod("doc_id", F.lit(2))
    )
    monkeypatch.setattr(quality, "_log_probabilities", score_spy)
    totals_df = quality._score_fold(0, [texts], texts)
    assert (
        sorted(sum(chunks, [])) == list(range(0, 200, 2)) and max(map(len, chunks)) < 65
    )
    expected_counts = [
        (n, len(words_of(text)), len(set(words_of(text)))) for n, text, _ in rows[::2]
    ]
    assert (
        collect_sorted_rows(totals_df, "doc_id", "n_words", "n_distinct")
        == expected_counts
    )


def test_training_does_not_shuffle_one_record_per_word_per_shard(spark):
    docs = documents(
        spark,
        [(n, generate_random_text(n, 2000, vocabulary=5000), "en") for n in range(50)],
    ).coalesce(1)
    with stage_metrics(spark) as stages:
        quality.train(quality._prepare_texts(docs).withColumn("half", F.lit(0)))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * 5000


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**63 + 2, 5, 2**63 + 1, 4, 5, 2**64 - 1, 0], np.uint64)
    sorted_hashes, sort_indices = sort_hashes(hashes)
    assert (
        sorted_hashes.tolist()
        == hashes[sort_indices].tolist()
        == sorted(hashes.tolist())
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 5000])
def test_lookup_table_returns_stored_values_and_default_for_missing_keys(size):
    keys = np.append(
        np.arange(100, dtype=np.uint64),
        np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64),
    )
    actual = _LookupTable([(keys[:size], np.arange(size))]).get(keys, -1.0)
    assert actual.tolist() == [*range(size), *[-1] * (len(keys) - size)]


def test_packing_round_trips_boundary_values_and_empty_columns():
    columns = [[0, 1, 2**24 - 2, 2**24 - 1, 2**24, -1, 2**63 - 1, -(2**63)], [], [7]]
    packed = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.view(np.int64).tolist() for column in unpack(packed)] == columns


def test_encodes_texts_as_words_and_word_shapes_with_repetition_symbols():
    words, shapes = encode_symbols(["the Paris, Oslo, BUY!!", "", "x " * 4, "x " * 9])
    (the, paris, oslo, buy, end), empty, short_run, long_run = shapes
    assert len(set(words[0])) == 5 and words[3] == [words[2][0]] * 9 + [BOUNDARY_SYMBOL]
    assert (
        paris == oslo
        and len({the, paris, buy, end}) == 4
        and [end] == empty == [BOUNDARY_SYMBOL]
    )
    assert long_run == [short_run[0]] * 7 + [
        REPETITION_SYMBOL,
        REPETITION_SYMBOL,
        BOUNDARY_SYMBOL,
    ]


def test_drops_gibberish_mixed_with_common_words(spark, large_dir):
    clean = load_trusted_texts(large_dir, "en")
    rng = random.Random(0)
    common_words = dict(Counter(words_of(" ".join(clean))).most_common(200))

    def garble_word(word: str) -> str:
        return (
            word
            if word in common_words
            else re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), word)
        )

    # Synthetic gibberish that preserves common words, uppercase letters and punctuation.
    gibberish = [
        " ".join(map(garble_word, words))
        for words in map(words_of, clean)
        if len(words) >= 200
    ]
    keep_rates = evaluate_quality_by_kind(
        spark, clean, clean=clean, gibberish=gibberish
    )["kept"].mean()
    assert keep_rates["clean"] >= 0.97 and keep_rates["gibberish"] <= 0.05


def test_keeps_high_quality_and_drops_low_quality_documents(spark, medium_dir):
    results = queries.quality_verdicts(spark, medium_dir).toPandas()
    texts = pd.read_parquet(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    assert sorted(results["doc_id"]) == sorted(texts["doc_id"])
    labelled = results.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    duplicate_groups = (
        find_near_duplicate_groups(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
        .drop("kept")
        .toPandas()
    )
    trusted = (
        labelled.query("quality == 1").merge(duplicate_groups).sort_values("doc_id")
    )
    by_language = trusted.drop_duplicates(["lang", "component_id"]).groupby("lang")
    assert list(by_language["typical_perplexity"].first()) == pytest.approx(
        list(by_language["perplexity"].median())
    )
    keep_rates = labelled.groupby("quality")["kept"].mean()
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05


def test_large_duplicate_groups_do_not_affect_models_or_threshold(spark):
    clean = [(n, generate_random_text(n, 200, vocabulary=9), "en") for n in range(40)]
    # Synthetic spam.
    junk = [(n, "BUY!! NOW$$ | 50% " * 20, "en") for n in range(1000, 1300)]
    duplicates = [(n, clean[0][1], "en") for n in range(2000, 2200)]

    def evaluate(trusted: list[tuple], untrusted: list[tuple]) -> pd.DataFrame:
        return quality.evaluate_quality(
            documents(spark, trusted + untrusted), documents(spark, trusted)
        ).toPandas()

    results_with_duplicates = evaluate(clean + duplicates, junk)
    assert set(results_with_duplicates.query("not kept")["doc_id"]) == set(
        range(1000, 1300)
    )
    assert_same_rows(
        results_with_duplicates.query("doc_id <= 1000"), evaluate(clean, junk[:1])
    )


def test_large_near_duplicate_group_does_not_skew_baseline_and_shuffled_text_and_filler_are_dropped(
    spark, large_dir
):
    clean = load_trusted_texts(large_dir, "de")
    rng = random.Random(0)
    long_docs = [words for words in map(words_of, clean) if len(words) >= 200]
    # The shuffled texts, filler and near-duplicate variants (a third of all rows) are synthetic.
    shuffled = [" ".join(rng.sample(words, len(words))) for words in long_docs[:100]]
    common_words = [
        word for word, _ in Counter(words_of(" ".join(clean))).most_common(5)
    ]
    filler = [" ".join(rng.choices(common_words, k=300)) for _ in range(10)]
    variants = [
        apply_random_edits(" ".join(long_docs[0]), seed, 1)
        for seed in range(len(clean + shuffled + filler) // 2)
    ]

    results = evaluate_quality_by_kind(
        spark,
        clean + variants[::2],
        clean=clean,
        family=variants,
        shuffled=shuffled,
        filler=filler,
    )
    assert (
        results["perplexity"].min()["family"]
        > results["perplexity"].median()["clean"] / 4
    )
    keep_rates = results["kept"].mean()
    assert (
        keep_rates["clean"] >= 0.97
        and keep_rates["family"] == 1
        and keep_rates["shuffled"] <= 0.05
        and keep_rates["filler"] == 0
    )


def test_thresholds_are_calibrated_on_trusted_texts_absent_from_input(spark):
    trusted = [generate_random_text(n, 200, vocabulary=9) for n in range(40)]
    # Synthetic spam.
    junk = [f"BUY!! NOW$$ | {n}% " * 20 for n in range(10)]
    keep_rates = evaluate_quality_by_kind(
        spark, trusted, clean=[generate_random_text(99, 200, vocabulary=9)], junk=junk
    )["kept"].mean()
    assert dict(keep_rates) == {"clean": 1, "junk": 0}


def test_handles_edge_case_rows(spark):
    clean_rows = [
        (n, generate_random_text(n, 200, vocabulary=9), "en" if n % 2 else None)
        for n in range(100, 140)
    ]
    short_text = generate_random_text(1, 30, vocabulary=9)
    edge_case_rows = [
        (None, short_text, "en"),
        (1, None, "en"),
        (2, " ", None),
        (3, short_text, None),
        (4, short_text, "xx"),
    ]
    edge_case_rows += [
        (5, short_text, "en"),
        (5, short_text, "en"),
        (6, short_text, "en"),
        (7, generate_random_text(2, 200_000, 9), "en"),
        (8, "A! ?? %", "en"),
    ]
    docs, trusted = (
        with_conflicting_columns(documents(spark, rows))
        for rows in (clean_rows + edge_case_rows, clean_rows)
    )
    results = {
        row.doc_id: row for row in quality.evaluate_quality(docs, trusted).collect()
    }
    assert [
        (results[n].n_words, results[n].perplexity is None, results[n].kept)
        for n in (None, *range(1, 9))
    ] == [
        (30, False, True),
        (0, True, False),
        (0, True, False),
        (30, False, True),
        (30, True, True),
        (60, False, True),
        (30, False, True),
        (200_000, False, True),
        (3, False, False),
    ]
    assert results[5].perplexity == pytest.approx(results[6].perplexity)


def test_keeps_all_documents_with_words_when_trusted_set_is_empty(spark):
    docs = documents(spark, [(1, "word", "en"), (2, "")])
    empty_df = documents(spark, [])
    assert collect_sorted_rows(quality.drop_low_quality(docs, empty_df), "doc_id") == [
        (1,)
    ]
