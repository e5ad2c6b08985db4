import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import get_test_data_path
from tests.llm.corpora import documents, generate_random_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from uncapped.llm import toxicity
from uncapped.llm.toxicity import ChainSettings, LexiconMatcher, train_chain


@pytest.mark.parametrize(("sample", "least_recall"), [("sf0.01", 0.5), ("sf0.1", 0.9)])
def test_holdout_recall_and_false_positive_rate_meet_thresholds(
    spark, sample, least_recall
):
    docs, labels = (
        spark.read.parquet(f"{get_test_data_path(sample)}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 > 0").withColumn(
        "spam", 1 - F.col("quality")
    )
    scores = (
        train_chain(docs, train_labels, ["spam", "toxic"]).classify(docs).toPandas()
    )
    holdout = scores.merge(labels.filter("doc_id % 4 = 0").toPandas())
    flagged_rate = holdout.groupby("toxic")["is_toxic"].mean()
    assert len(scores) == docs.count()
    assert flagged_rate[1] >= least_recall and flagged_rate[0] <= 0.02
    assert (holdout["is_spam"] == (holdout["quality"] == 0)).mean() >= 0.95


@pytest.fixture(scope="module")
def trained(spark):
    """Train a classifier chain on synthetic insults and threats, capturing each model's training rows."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        random_label, insult, threat = (int(rng.random() < 0.4) for _ in range(3))
        rows.append(
            (
                doc_id,
                f"{generate_random_text(doc_id, 40, 2000)} {'Blockhead! ' * insult} {'or else ' * threat}",
            )
        )
        labels.append(
            (
                doc_id,
                random_label,
                None if doc_id % 50 == 0 else insult,
                insult | threat,
                0,
            )
        )
    labels += [(None, 1, 1, 1, 1), (9999, 1, 1, 1, 1), labels[1]]
    labels_df = spark.createDataFrame(
        labels, "doc_id long, luck int, insult int, abuse int, never int"
    )
    training_sets = []
    original_term_counts = toxicity._term_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            toxicity,
            "_term_counts",
            lambda examples: training_sets.append(examples.toPandas())
            or original_term_counts(examples),
        )
        docs = with_conflicting_columns(documents(spark, [*rows, (None, None)]))
        chain = train_chain(
            docs,
            labels_df,
            labels_df.columns[1:],
            ChainSettings(max_examples=500, folds=2),
        )
    return (
        chain,
        training_sets,
        pd.DataFrame(labels[:600], columns=labels_df.columns),
        docs,
    )


def test_downstream_models_train_on_out_of_fold_probabilities_of_bounded_sample(
    trained,
):
    chain, (first_train, second_train, third_train, _), labels, docs = trained
    in_sample = (
        chain.classify(docs).toPandas().merge(labels).merge(first_train[["doc_id"]])
    )
    assert len(first_train) == 500
    # A random label can only be overfitted: predictions correlate with it in-sample, but not in the next model's input.
    assert in_sample["luck_probability"].corr(in_sample["luck"]) > 0.8
    assert abs(second_train["chance_0"].corr(second_train["label_0"])) < 0.2
    assert third_train["chance_1"].corr(third_train["label_1"]) > 0.9
    assert chain.links["abuse"].model.stages[-2].getInputCols()[-2:] == [
        "chance_0",
        "chance_1",
    ]


def test_classify_handles_edge_case_rows_and_category_without_positives(spark, trained):
    rows = [
        (None, "blockhead!"),
        (1, None),
        (2, ""),
        (3, "w1 or else"),
        (3, "w1 or else"),
        (4, generate_random_text(9, 40, 2000)),
    ]
    rows.append((5, " ".join(f"calm{n}" for n in range(100_000)) + " BLOCKHEAD!"))
    scores = trained[0].classify(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(
        scores, "doc_id", "is_insult", "is_abuse", "never_probability"
    ) == [
        (None, True, True, 0),
        (1, False, False, 0),
        (2, False, False, 0),
        (3, False, True, 0),
        (3, False, True, 0),
        (4, False, False, 0),
        (5, True, True, 0),
    ]


def test_lexicon_includes_predictive_terms_and_excludes_terms_unique_to_duplicated_text(
    spark,
):
    # jibe0 to jibe19 are synthetic placeholders for insults.
    rows = [
        (
            n,
            f"{generate_random_text(n, 30, 20)} own{n} "
            + (f"jibe{n % 20}" if n < 80 else ""),
        )
        for n in range(400)
    ]
    rows += [(n, "jibe0 bystander") for n in range(-30, 0)]
    labels = spark.createDataFrame(
        [(n, int(n < 80)) for n, _ in rows], "doc_id long, insult int"
    )
    chain = train_chain(documents(spark, rows), labels, ["insult"])
    assert set(chain.links["insult"].model.stages[0].lexicon) == {
        f"jibe{n}" for n in range(20)
    }
    test_docs = documents(
        spark,
        [
            (1, f"{generate_random_text(999, 30, 20)} jibe7"),
            (2, f"{generate_random_text(999, 30, 20)} bystander"),
        ],
    )
    assert collect_sorted_rows(chain.classify(test_docs), "doc_id", "is_insult") == [
        (1, True),
        (2, False),
    ]


def test_heavily_duplicated_toxic_text_does_not_displace_other_insult_terms(spark):
    # jibe0 to jibe19 are synthetic placeholders for insults.
    rows = [
        (n, f"{generate_random_text(n, 30, 60)} " + (f"jibe{n % 20}" if n < 80 else ""))
        for n in range(800)
    ]
    rows += [(n, "jibe0 bystander") for n in range(-400, 0)]
    labels = spark.createDataFrame(
        [(n, int(n < 80)) for n, _ in rows], "doc_id long, insult int"
    )
    chain = train_chain(
        documents(spark, rows), labels, ["insult"], ChainSettings(max_terms=40)
    )
    test_docs = documents(
        spark,
        [(n, f"{generate_random_text(1000 + n, 30, 60)} jibe{n}") for n in range(25)],
    )
    assert collect_sorted_rows(chain.classify(test_docs), "doc_id", "is_insult") == [
        (n, n < 20) for n in range(25)
    ]


@pytest.mark.parametrize(("lexicon", "hits"), [(["a", "'\\", "z"], 2), ([], 0)])
def test_lexicon_matcher_counts_hits(spark, lexicon, hits):
    terms_df = spark.createDataFrame(
        [([],), (["a", "b", "'\\"],)], "terms array<string>"
    )
    assert collect_sorted_rows(
        LexiconMatcher(lexicon).transform(terms_df), "log_hits"
    ) == [(0,), (pytest.approx(math.log1p(hits)),)]


def test_handles_empty_tables(spark):
    chain = train_chain(
        documents(spark, []),
        spark.createDataFrame([], "doc_id long, a int, b int"),
        ["a", "b"],
    )
    assert chain.classify(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(chain.classify(documents(spark, [(1, "text")]))) == [
        (1, 0, False, 0, False)
    ]
