"""Approximate maximum inner product search over learned partitions.

Each vector is stored in its most probable partition. Each query probes its top-ranked partitions and is scored exactly
within them. The probe count is calibrated against brute force, so poorly clustered vectors cost more probes instead of
losing recall. Work is split into tiles of bounded size, so skewed partitions do not cause straggler tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uncapped.llm.corpus import bounded_sample
from uncapped.llm.routing import Router, train_router, to_matrix
from uncapped.llm.words import sizes_to_offsets, run_start_mask
from uncapped.session import get_shuffle_partitions
from uncapped.sources.scratch import materialize

# Upper bound on the average number of indexed vectors per tile, and likewise of queries.
TILE_ROWS = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Partitions are learned from an in-memory sample of at most ``sample_rows`` vectors.

    The probe count is the smallest that reaches ``target_recall`` on a sample of at most ``trial_queries`` queries.
    """

    partitions: int = 64
    sample_rows: int = 16_384
    graph_degree: int = 10
    target_recall: float = 0.95
    trial_queries: int = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours (or all, if fewer exist), excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id),
    ``vec_id``, ``score`` (the double-precision inner product), and the search's ``n_probes`` and ``measured_recall``.
    A row is ignored if its id is null, or if its vector is null, all zeros, has non-finite values or is not of the most
    common length. Duplicate ids are resolved to the lexicographically smallest vector. Other columns are dropped.
    """
    index = VectorIndex.build(vectors, settings)
    queries = materialize(filter_valid_vectors(queries, index.dimensions))
    calibration_queries = materialize(
        bounded_sample(queries, "vec_id", settings.trial_queries)
    )
    recalls = index.recall_by_probes(calibration_queries, k)
    n_probes = min(
        int(np.searchsorted(recalls, settings.target_recall)) + 1, len(recalls)
    )
    neighbours = index.search(queries, k, n_probes).drop("probe")
    return neighbours.withColumns(
        {
            "n_probes": F.lit(n_probes),
            "measured_recall": F.lit(float(recalls[n_probes - 1])),
        }
    )


def filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep finite, nonzero vectors of length ``dimensions`` with a non-null id, deduplicated by id."""
    valid_vectors = _filter_finite_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned index holding the router, the indexed vectors with their ``partition``, and the partition sizes."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Train the router on a deduplicated sample and assign every valid vector to a partition."""
        length_counts = (
            _filter_finite_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimensions = (length_counts.orderBy(F.desc("count"), "length").first() or [1])[
            0
        ]
        valid_vectors = materialize(filter_valid_vectors(vectors, dimensions))
        sampled_embeddings = bounded_sample(
            valid_vectors, "vec_id", settings.sample_rows
        ).toArrow()["embedding"]
        sample = (
            np.unique(to_matrix(sampled_embeddings), axis=0)
            if len(sampled_embeddings)
            else np.empty((0, dimensions))
        )
        router = train_router(
            vectors.sparkSession, sample, settings.partitions, settings.graph_degree
        )

        @F.arrow_udf("long")
        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.ranked(to_matrix(embeddings))[:, 0])

        rows = materialize(
            valid_vectors.withColumn("partition", assign_partition("embedding"))
        )
        sizes = dict(rows.groupBy("partition").count().collect())
        return cls(
            router,
            rows,
            np.array(
                [sizes.get(partition_id, 0) for partition_id in range(len(router.bias))]
            ),
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.router.weights.shape[1]

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Search each valid query's top ``n_probes`` partitions, or more if they hold fewer than ``k`` other vectors.

        Returns ``query_id``, ``rank``, ``vec_id``, ``score`` and the 0-based ``probe`` that found the vector.
        """
        n_slices = F.lit(
            np.maximum(np.ceil(self.sizes / TILE_ROWS), 1).astype(np.int64)
        )[F.col("partition")]
        n_blocks = max(math.ceil(queries.count() / TILE_ROWS), 1)

        @F.arrow_udf("array<long>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            return _select_probe_partitions(
                router.ranked(to_matrix(embeddings)), sizes, n_probes, k + 1
            )

        router, sizes = self.router, self.sizes
        routed = queries.select(
            "vec_id",
            "embedding",
            F.posexplode(route_queries("embedding")).alias("probe", "partition"),
        )
        query_rows = routed.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        query_rows = query_rows.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
        )
        index_rows = self.rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        index_rows = index_rows.withColumn(
            "slice", F.pmod(F.xxhash64("vec_id"), n_slices)
        )

        # This stage is compute-bound despite its small input, so fix the partition count to prevent AQE coalescing.
        tile_keys = ["partition", "slice", "block"]
        combined = query_rows.unionByName(index_rows, allowMissingColumns=True)
        tiles = combined.repartition(
            get_shuffle_partitions(queries.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        candidates = tiles.applyInArrow(
            lambda rows: _top_k_in_tile(rows, k),
            "query_id long, vec_id long, score double, probe int",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "probe"
        ).filter(F.col("rank") <= k)

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Return the recall at each probe count, starting at 1, relative to a brute-force search of all partitions."""
        hits_by_probe = dict(
            self.search(queries, k, len(self.sizes)).groupBy("probe").count().collect()
        )
        cumulative_hits = np.cumsum(
            [hits_by_probe.get(probe, 0) for probe in range(len(self.sizes))]
        )
        return (
            cumulative_hits / cumulative_hits[-1]
            if hits_by_probe
            else np.ones(len(cumulative_hits))
        )


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _select_probe_partitions(
    ranked_partitions: np.ndarray, sizes: np.ndarray, n_probes: int, min_rows: int
) -> pa.ListArray:
    rows_before = np.cumsum(sizes[ranked_partitions], axis=1) - sizes[ranked_partitions]
    is_probed = (np.arange(len(sizes)) < n_probes) | (rows_before < min_rows)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_probed.sum(axis=1)), ranked_partitions[is_probed]
    )


def _top_k_in_tile(rows: pa.Table, k: int) -> pa.Table:
    is_query = rows["probe"].is_valid().to_numpy(zero_copy_only=False)
    vectors = to_matrix(rows["embedding"])
    ids = rows["vec_id"].to_numpy()
    query_idx, vector_idx = _select_top_k_candidates(
        vectors, ids, np.flatnonzero(is_query), np.flatnonzero(~is_query), k
    )
    # Sum in a fixed order so equal vectors get equal scores in every tile; matrix multiplication does not guarantee it.
    scores = sum(
        (component[query_idx] * component[vector_idx] for component in vectors.T),
        np.zeros(len(query_idx)),
    )
    order = np.lexsort([ids[vector_idx], -scores, query_idx])
    positions = np.arange(len(order))
    top_k = order[
        positions - np.maximum.accumulate(positions * run_start_mask(query_idx[order]))
        < k
    ]
    columns = {
        "query_id": ids[query_idx[top_k]],
        "vec_id": ids[vector_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table({**columns, "probe": rows["probe"].take(query_idx[top_k])})


def _select_top_k_candidates(
    vectors: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Return the query and vector row indices of pairs in their query's top ``k``, or within rounding error of it."""
    scores = vectors[query_idx] @ vectors[vector_idx].T
    is_candidate = ids[query_idx, None] != ids[vector_idx]
    if len(vector_idx) > k:
        kth_score = np.partition(np.where(is_candidate, scores, -np.inf), -k, axis=1)[
            :, -k
        ]
        norms = np.linalg.norm(vectors, axis=1)
        tolerance = (
            4
            * vectors.shape[1]
            * np.finfo(float).eps
            * norms[query_idx]
            * norms[vector_idx].max()
        )
        is_candidate &= scores >= (kth_score - tolerance)[:, None]
    return map(np.take, (query_idx, vector_idx), np.nonzero(is_candidate))
