"""Learned space partitions for similarity search (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions with few edges between them. A small classifier
is then trained on the partition labels, so it can assign any vector to a partition and rank partitions for any query.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

# Number of sample rows per task when building the k-NN graph.
_GRAPH_BLOCK_ROWS = 512
_EXAMPLES_PER_TASK = 4096
_SMOOTHING_STEPS = 30


class Router(NamedTuple):
    """Softmax classifier over L2-normalized vectors, with one row of ``weights`` and one ``bias`` per partition."""

    weights: np.ndarray
    bias: np.ndarray

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability. Rankings do not depend on batching."""
        scores = np.einsum("nd,pd->np", l2_normalize(vectors), self.weights) + self.bias
        return np.argsort(-scores, axis=1, kind="stable")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def train_router(
    spark: SparkSession, sample: np.ndarray, num_partitions: int, num_neighbours: int
) -> Router:
    """Train a router over up to ``num_partitions`` partitions, each with more than ``num_neighbours`` sample vectors."""
    num_partitions = min(num_partitions, len(sample) // (num_neighbours + 1))
    if num_partitions < 2:
        return Router(np.zeros((1, sample.shape[1])), np.zeros(1))
    points = l2_normalize(sample)
    labels = partition_graph(
        points, build_knn_graph(spark, points, num_neighbours), num_partitions
    )
    list_array = pa.ListArray.from_arrays(
        np.arange(len(points) + 1) * points.shape[1], points.ravel()
    )
    train_df = spark.createDataFrame(pa.table({"point": list_array, "label": labels}))
    train_df = train_df.select(array_to_vector("point").alias("features"), "label")
    estimator = LogisticRegression(family="multinomial", regParam=0.01, maxIter=20)
    model = estimator.fit(train_df.coalesce(len(points) // _EXAMPLES_PER_TASK + 1))
    return Router(model.coefficientMatrix.toArray(), model.interceptVector.toArray())


def build_knn_graph(
    spark: SparkSession, points: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Find each point's ``num_neighbours`` nearest neighbours, excluding itself, in blocks. The sample must be bounded."""
    points_bc = spark.sparkContext.broadcast(points.astype(np.float32))

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["id"].to_numpy()
            similarity = points_bc.value[row_ids] @ points_bc.value.T
            similarity[np.arange(len(row_ids)), row_ids] = -np.inf
            yield pa.record_batch(
                {
                    "neighbour": np.argpartition(similarity, -num_neighbours, axis=1)[
                        :, -num_neighbours:
                    ].ravel()
                }
            )

    ids_df = spark.range(
        len(points), numPartitions=len(points) // _GRAPH_BLOCK_ROWS + 1
    )
    graph = (
        ids_df.mapInArrow(find_neighbours, "neighbour long")
        .toArrow()["neighbour"]
        .to_numpy()
        .reshape(-1, num_neighbours)
    )
    points_bc.unpersist()
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each node to a partition by recursive spectral bisection. Partition sizes differ by at most one."""
    labels = np.zeros(len(points), np.int64)
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    targets = graph.ravel()
    edges = np.array([[*sources, *targets], [*targets, *sources]])
    stack = [(0, num_partitions)]
    while stack:
        label, n_parts = stack.pop()
        if n_parts > 1:
            nodes = np.flatnonzero(labels == label)
            subgraph_edges = nodes.searchsorted(
                edges[:, (labels[edges] == label).all(axis=0)]
            )
            sorted_nodes = nodes[
                np.argsort(
                    _approximate_fiedler_vector(points[nodes], *subgraph_edges),
                    kind="stable",
                )
            ]
            labels[sorted_nodes[len(nodes) * (n_parts // 2) // n_parts :]] = (
                label + n_parts // 2
            )
            stack += [
                (label, n_parts // 2),
                (label + n_parts // 2, n_parts - n_parts // 2),
            ]
    return labels


def _approximate_fiedler_vector(
    points: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Approximate the Fiedler vector by repeatedly averaging first principal component scores over neighbours."""
    centred = points - points.mean(axis=0)
    fiedler = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    degrees = np.bincount(sources, minlength=len(points)) + 1
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (
            fiedler + np.bincount(sources, fiedler[targets], len(points))
        ) / degrees
        fiedler -= fiedler.mean()
    return fiedler
