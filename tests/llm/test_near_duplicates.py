import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows
from uncapped.llm import near_duplicates
from uncapped.llm.components import connected_components
from uncapped.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from uncapped.llm.shingles import ShingleSets


def brute_force_duplicate_groups(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if components[left_id] != components[right_id]:
            n_shared = len(shingles[left_id] & shingles[right_id])
            if 100 * n_shared >= threshold_percent * (
                len(shingles[left_id]) + len(shingles[right_id]) - n_shared
            ):
                low, high = sorted([components[left_id], components[right_id]])
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    )


def test_large_cluster_chain_and_shared_passage_match_brute_force_with_few_candidates(
    spark, monkeypatch, no_broadcast
):
    original = generate_random_text(1, 200)
    passage = generate_random_text(2, 150)
    chain = [generate_random_text(3, 200)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    variants = [
        apply_random_edits(original, seed, seed % 7) for seed in range(100, 700)
    ]
    overlapping_texts = [
        f"{passage} {generate_random_text(seed, 5 + seed % 40)}"
        for seed in range(1000, 1150)
    ]
    texts = [*variants, *chain, *overlapping_texts]
    rows = list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(candidate_pairs, *args):
        pair_counts.append(candidate_pairs.count())
        return original_verify(candidate_pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilaritySettings(0.85))
    ) == brute_force_duplicate_groups(rows, 85)
    assert sum(pair_counts) < 4 * len(rows)


def test_handles_edge_case_rows_and_threshold_is_inclusive(spark):
    long_text = generate_random_text(4, 150_000)
    words = generate_random_text(5, 104).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (5, "two\tWORDS "),
        (None, "two words"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, apply_random_edits(long_text, 0, 50)),
        (10, long_text[: len(long_text) // 2]),
        (11, " ".join(words)),
        (12, " ".join(words[:84])),
        (13, " ".join(words[21:])),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        "doc_id",
        "component_id",
    ) == [
        (None, None),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 8),
        (10, 10),
        (11, 11),
        (12, 11),
        (13, 13),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_shared", [2, 20, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_as_accurately_as_independent_hashes(
    n_shared,
):
    texts = [
        f"{generate_random_text(i // 2, n_shared)} {generate_random_text(1000 + i, n_shared // 2)}"
        for i in range(400)
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(128)
    assert (sketches < np.iinfo(np.uint64).max).all()
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.015)
    assert jaccard_estimates.std() <= 1.1 * np.sqrt(0.25 / 128)


def test_connected_components_handles_long_chains_in_any_order(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7, 7),
        (3, 2),
        (5000, 5000),
    ]
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == [(node, 0) for node in range(1, 101)] + [
        (node, 1000) for node in range(1001, 1100)
    ]
