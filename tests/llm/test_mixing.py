import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_random_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from uncapped.llm import queries
from uncapped.llm.mixing import mix_sources, poisson_quantile


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["web"] * 6000
        + ["books"] * 500
        + [None] * 1500
        + ["tiny"] * 2
        + ["unwanted"] * 100
    )
    return documents(
        spark,
        [
            (n, "x" * (40 if name == "books" else 10), None, name)
            for n, name in enumerate(sources)
        ],
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, prob)
        for mean in (0.001, 0.7, 3.0, 499.0, 501.0, 30_000.0)
        for prob in (1e-9, 0.2, 0.5, 0.999999)
    ]
    expected = []
    for mean, prob in cases:
        pmf = [
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(40_000)
        ]
        expected.append((mean, prob, np.cumsum(pmf).searchsorted(prob)))
    df = spark.createDataFrame(cases, "mean double, draw double")
    assert (
        collect_sorted_rows(
            df.withColumn("count", poisson_quantile(F.col("draw"), F.col("mean")))
        )
        == expected
    )


def test_mixture_matches_source_weights_and_is_shuffled(docs):
    weights = {"web": 3, "books": 4, None: 2, "tiny": 1, "absent": 5}
    mixed = mix_sources(docs, weights, epochs=2).toPandas().fillna({"source": "null"})
    proportions = mixed["text"].str.len().groupby(mixed["source"]).sum() / (2 * 96_020)
    assert proportions.to_dict() == pytest.approx(
        {"web": 0.3, "books": 0.4, "null": 0.2, "tiny": 0.1}, rel=0.07
    )
    copies = mixed.groupby("doc_id").agg(
        numbers=("copy_number", sorted), count=("n_copies", "first")
    )
    assert all(
        copy_numbers == list(range(count))
        for copy_numbers, count in copies.itertuples(index=False)
    )
    web_counts = copies["count"].reindex(range(6000), fill_value=0)
    assert web_counts.var() == pytest.approx(web_counts.mean(), rel=0.1)
    assert abs(mixed["doc_id"].autocorr()) < 0.05


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_sample(df, seed):
        return collect_sorted_rows(mix_sources(df, seed=seed), "shuffle_key", "doc_id")

    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(7), 1)
        != collect_sample(docs, 2)
    )


def test_default_weights_are_sqrt_of_source_size_and_plan_has_no_python_udfs(
    spark, small_dir
):
    mixture_df = queries.source_mixture(spark, small_dir)
    sizes = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .toPandas()
        .groupby("source")["n_chars"]
        .sum()
    )
    rates = mixture_df.toPandas().groupby("source")["repetition_rate"].first()
    assert list(rates) == pytest.approx(
        list((sizes.sum() / np.sqrt(sizes).sum() / np.sqrt(sizes))[rates.index])
    )
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_random_text(0, 50_000)),
    ]
    rows.append((5, "", None, "void"))
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(
        edge_case_df, {None: 1, "void": 1}, epochs=20, annotate=False
    )
    counts = dict(mixed_df.groupBy("doc_id").count().collect())
    assert (
        mixed_df.columns == edge_case_df.columns
        and mixed_df.subtract(edge_case_df).isEmpty()
    )
    assert set(counts) == {None, 1, 2, 3, 4} and counts[3] % 2 == 0
    assert (
        mix_sources(documents(spark, [])).isEmpty()
        and mix_sources(edge_case_df, {}).isEmpty()
    )
    with pytest.raises(ValueError):
        mix_sources(edge_case_df, {"web": -1})
