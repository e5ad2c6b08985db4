"""Near-duplicate detection using similarity sketches, LSH banding and exact verification on the full texts.

Documents with identical shingle sets are deduplicated first. The rest are assigned to one bucket per sketch band.
Members of large buckets, such as many variants of one document, are re-bucketed by their rarest shingles, at least
one of which any two near-duplicates must share (the prefix filter of Xiao, Wang, Lin and Yu, 2008).

A bucket is never expanded into all pairs or collected in a single task. Its members are compared with a pivot, the
verified edges are merged into connected components, and the pivot is removed. A bucket is resolved once all its
members are in one component. Unresolved buckets are processed with more pivots per iteration until no members remain,
so bucket sizes are not capped and no edge is lost.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncapped.llm.components import connected_components
from uncapped.llm.corpus import IdSet, select_texts, deterministic_uniform
from uncapped.llm.shingles import ShingleSets
from uncapped.llm.words import reduce_windows, iter_text_slices
from uncapped.operators.joins import lookup_join
from uncapped.sources.scratch import materialize, materialize_step

# Buckets above this size are re-bucketed by their members' rarest shingles, which prunes most candidate pairs.
LARGE_BUCKET_THRESHOLD = 8
# The pivot count is multiplied by this factor after each iteration over the unresolved buckets.
PIVOT_GROWTH_FACTOR = 16
# Maximum probability that the sketch filter rejects a true near-duplicate pair before verification.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-8


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are near-duplicates when the Jaccard similarity of their word shingles is at least ``threshold``.

    A pair with similarity ``s`` shares no bucket with probability about ``(1 - s ** band_rows) ** bands``: with the
    defaults, 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9. A lower threshold needs fewer rows per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @property
    def bins(self) -> int:
        """The number of bins in a sketch."""
        return self.bands * self.band_rows

    def is_reached(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets sharing ``overlap`` shingles meet the threshold, using integers so that ties match."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return overlap * ratio.denominator >= (total_size - overlap) * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    ASCII letters are lowercased, and a text shorter than one shingle is treated as a single shingle. Rows with a null
    id, a null text or no words never match and are kept. Rows with the same id are treated as one document, which can
    match on any of its texts. Other columns are dropped.
    """
    return materialize_step(
        docs.sparkSession,
        partial(_compute_duplicate_groups, select_texts(docs), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each group from ``find_near_duplicate_groups``, unchanged."""
    return IdSet(
        find_near_duplicate_groups(docs, similarity).filter(~F.col("kept"))
    ).others(docs)


def _compute_duplicate_groups(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, signature array<long>"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n"), *sketch_aggs
        )
    )
    representatives = distinct_sets.filter(F.col("n") > 1).select("digest", "node", "n")
    exact_duplicates = lookup_join(
        valid_sketches,
        representatives,
        ["digest"],
        spread_by=["doc_id"],
        counted_in="n",
    )
    components = connected_components(exact_duplicates.select("doc_id", "node"))

    band_buckets = materialize(
        _filter_shared_keys(
            distinct_sets.select("node", F.explode("buckets").alias("band")), "band"
        )
    )
    candidate_texts = materialize(_get_member_texts(band_buckets, texts).distinct())
    is_large_bucket = F.col("count") > LARGE_BUCKET_THRESHOLD
    prefix_buckets = _build_prefix_filter_buckets(
        _get_member_texts(band_buckets.filter(is_large_bucket), candidate_texts),
        similarity,
    )
    all_buckets = (
        band_buckets.filter(~is_large_bucket)
        .drop("count")
        .unionByName(prefix_buckets, allowMissingColumns=True)
    )
    members = all_buckets.join(
        distinct_sets.select("node", "n_shingles", "signature"), "node"
    )
    members = members.withColumn("n_shareable", F.least("n_shareable", "n_shingles"))
    components = _link_buckets(members, components, candidate_texts, similarity)

    labelled = sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return labelled.select(
        "doc_id", "n_shingles", component_id, F.col("component").isNull().alias("kept")
    )


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, renaming it to ``bucket`` and adding its row ``count``."""
    key_counts = rows.groupBy(key).count().filter(F.col("count") > 1)
    return lookup_join(
        rows, key_counts, [key], spread_by=["node"], counted_in="count"
    ).withColumnRenamed(key, "bucket")


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return IdSet(members.select(F.col("node").alias("doc_id"))).members(texts)


def _build_prefix_filter_buckets(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign each text to a ``bucket`` for every shingle that could be the rarest it shares with a near-duplicate.

    ``n_shareable`` is the upper bound on the overlap in that case: the shingle itself plus all more frequent ones.
    """
    versioned_texts = texts.withColumn("version", F.hash("text"))
    schema = "node long, version int, shingles array<long>"
    shingle_sets = materialize(
        versioned_texts.mapInArrow(partial(_list_shingles, similarity), schema)
    )
    exploded = shingle_sets.select(
        "node",
        "version",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("count"), "bucket"
    )
    ranked = _filter_shared_keys(exploded, "shingle").withColumn(
        "n_shareable", F.row_number().over(frequency_window).cast("long")
    )
    can_meet_threshold = similarity.is_reached(
        F.col("n_shareable"), F.col("size") + F.col("n_shareable")
    )
    return ranked.filter(can_meet_threshold).select("bucket", "node", "n_shareable")


def _link_buckets(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Merge all near-duplicate edges between members of the same bucket into ``components``."""
    n_pivots = 1
    while True:
        labelled = members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        members = materialize(
            _choose_pivots(materialize(labelled), n_pivots, similarity)
        )
        if members.isEmpty():
            return components
        edges = materialize(
            _verified(
                materialize(_generate_pivot_pairs(members, similarity)),
                texts,
                similarity,
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        members = members.filter(~F.col("is_pivot")).drop("component", "is_pivot")
        n_pivots *= PIVOT_GROWTH_FACTOR


def _choose_pivots(
    members: DataFrame, n_pivots: int, similarity: SimilaritySettings
) -> DataFrame:
    """Return the members that could still gain an edge, flagging about ``n_pivots`` per bucket as ``is_pivot``.

    One pivot is the member with the highest fraction of shareable shingles, usually the original of a set of variants.
    The rest are sampled from outside the bucket's largest component, since removing those members resolves the bucket.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("n_shingles").alias("smallest"),
        F.min(F.struct(-F.col("n_shareable") / F.col("n_shingles"), "node")).alias(
            "centre"
        ),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.min("smallest").alias("smallest"),
        F.min("centre")["node"].alias("centre"),
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("n_outside"),
    )
    unresolved_buckets = bucket_stats.filter(F.col("n_outside") > 0)
    joined = lookup_join(
        members, unresolved_buckets, ["bucket"], spread_by=["node"], counted_in="size"
    )
    candidates = joined.filter(
        similarity.is_reached(
            F.col("n_shareable"),
            F.col("n_shingles") + F.greatest("smallest", "n_shareable"),
        )
    )
    is_sampled = (
        deterministic_uniform("node", F.lit(n_pivots)) * F.col("n_outside")
        < n_pivots - 1
    )
    is_pivot = (F.col("node") == F.col("centre")) | (
        is_sampled & (F.col("component") != F.col("largest"))
    )
    return candidates.select(*members.columns, is_pivot.alias("is_pivot"))


def _generate_pivot_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return member-pivot candidate pairs from different components that pass the size and sketch filters."""
    pivots = members.filter("is_pivot").select("bucket", F.struct("*").alias("pivot"))
    pivot = F.col("pivot")
    max_overlap = F.least("n_shareable", pivot["n_shareable"])
    pairs = lookup_join(members, pivots, ["bucket"], spread_by=["node"]).filter(
        (F.col("component") != pivot["component"])
        & (~F.col("is_pivot") | (F.col("node") > pivot["node"]))
        & similarity.is_reached(max_overlap, F.col("n_shingles") + pivot["n_shingles"])
        & _sketches_agree(F.col("signature"), pivot["signature"], similarity)
    )
    return pairs.select("node", pivot["node"].alias("pivot")).distinct()


def _sketches_agree(
    left: Column, right: Column, similarity: SimilaritySettings
) -> Column:
    """Check that the number of mismatched bins is within Hoeffding's bound.

    Signatures store two bits per bin, so unequal bins show up as mismatches with probability 3/4.
    """
    n_words = math.ceil(similarity.bins / 64)
    xor_words = [left[index].bitwiseXOR(right[index]) for index in range(2 * n_words)]
    mismatches = sum(
        F.bit_count(low.bitwiseOR(high))
        for low, high in zip(xor_words[:n_words], xor_words[n_words:])
    )
    expected_mismatches = 0.75 * (1 - similarity.threshold) * similarity.bins
    return mismatches <= expected_mismatches + math.sqrt(
        similarity.bins * -math.log(_SKETCH_FALSE_NEGATIVE_RATE) / 2
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    pivot_texts = _get_member_texts(
        pairs.select(F.col("pivot").alias("node")), texts
    ).toDF("pivot", "pivot_text")
    with_pivot_text = lookup_join(pairs, pivot_texts, ["pivot"], spread_by=["node"])
    with_both_texts = with_pivot_text.join(
        _get_member_texts(pairs, texts).toDF("node", "text"), "node"
    )
    return with_both_texts.mapInArrow(
        partial(_filter_similar_pairs, similarity), "node long, pivot long"
    )


def _compute_sketches(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        sketches = shingle_sets.sketches(similarity.bins)
        buckets = reduce_windows(sketches.reshape(-1), similarity.band_rows)[
            :: similarity.band_rows
        ]
        padded = np.pad(sketches, [(0, 0), (0, -similarity.bins % 64)])
        signatures = np.packbits(np.hstack([padded & 1, padded & 2]) > 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": _hash_shingle_sets(shingle_sets),
                "buckets": _to_equal_length_lists(buckets.view(np.int64), len(batch)),
                "signature": _to_equal_length_lists(
                    signatures.view(np.int64), len(batch)
                ),
            }
        )


def _list_shingles(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        shingles = pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.values.view(np.int64)
        )
        yield pa.record_batch(
            {"node": batch["doc_id"], "version": batch["version"], "shingles": shingles}
        )


def _filter_similar_pairs(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, "text", "pivot_text"):
        texts = pa.concat_arrays(
            [batch["text"], batch["pivot_text"]]
        ).dictionary_encode()
        shingle_sets = ShingleSets.of(
            texts.dictionary, similarity.shingle_words, exact=True
        )
        node_idx, pivot_idx = texts.indices.to_numpy().reshape(2, -1)
        overlaps = np.fromiter(
            map(shingle_sets.overlap, node_idx, pivot_idx), np.int64, len(batch)
        )
        is_match = similarity.is_reached(
            overlaps, shingle_sets.sizes[node_idx] + shingle_sets.sizes[pivot_idx]
        ) & (overlaps > 0)
        yield batch.select(["node", "pivot"]).filter(is_match)


def _hash_shingle_sets(shingle_sets: ShingleSets) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(shingle_sets.one(i)).digest()[:16]
            for i in range(len(shingle_sets.sizes))
        ],
        pa.binary(),
    )


def _to_equal_length_lists(values: np.ndarray, count: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(count + 1) * (len(values) // count), values
    )
