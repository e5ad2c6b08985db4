import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows
from uncapped.llm import neighbours, queries
from uncapped.llm.neighbours import IndexSettings, find_nearest_neighbours
from uncapped.llm.routing import partition_graph, l2_normalize, build_knn_graph

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(16, 24))[np.arange(n_vectors) % 16]
        + rng.normal(size=(n_vectors, 24)) * 0.3
    )


def validate_and_compute_recall(
    results: pd.DataFrame, vectors: np.ndarray, k: int
) -> float:
    """Check scores and ranking against an exact search, and return the mean recall@k."""
    recalls = []
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert list(rows["score"]) == list(scores[rows["vec_id"]])
        assert list(rows["vec_id"]) == list(
            np.array(exact_ranking)[np.isin(exact_ranking, rows["vec_id"])]
        )
        recalls.append(rows["vec_id"].isin(exact_ranking[:k]).mean())
    return np.mean(recalls)


def test_sample_embeddings_meet_recall_target(spark, medium_dir):
    vectors = np.stack(
        pd.read_parquet(f"{medium_dir}/embeddings.parquet").sort_values("vec_id")[
            "embedding"
        ]
    )
    results = queries.embedding_neighbours(spark, medium_dir).toPandas()
    assert set(results["query_id"]) == set(range(0, len(vectors), 20))
    assert validate_and_compute_recall(
        results, vectors.astype(float), 20
    ) == pytest.approx(results["measured_recall"][0])
    assert results["measured_recall"][0] >= 0.9


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    vectors = generate_clustered_vectors(4500)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = IndexSettings(partitions=16, sample_rows=1500, trial_queries=100)
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 17 = 0"), 10, settings
    ).toPandas()
    assert validate_and_compute_recall(results, vectors, 10) >= 0.9
    assert results["n_probes"][0] <= 4


def test_graph_partitions_are_balanced_with_small_edge_cut(spark):
    points = l2_normalize(generate_clustered_vectors(1603))
    graph = build_knn_graph(spark, points, 10)
    partition_ids = partition_graph(points, graph, 8)
    assert set(np.bincount(partition_ids)) == {200, 201}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.05


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (2, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 5).isEmpty()
