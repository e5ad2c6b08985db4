import random

import pytest

from tests.llm.corpora import (
    documents,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows
from uncapped.llm import repeated_passages
from uncapped.llm.repeated_passages import remove_repeated_passages


def brute_force_remove_passages(rows: list[tuple], window: int) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        remaining_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        seen.update(ngrams)
    return remaining_words


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert {
        row.doc_id: words_of(row.text) for row in actual
    } == brute_force_remove_passages(rows, window)
    assert all(row.n_words - row.n_removed == len(words_of(row.text)) for row in actual)


@pytest.mark.parametrize(("window", "crowded"), [(1, 2048), (9, 2048), (9, 5)])
def test_overlapping_small_vocabulary_texts_match_brute_force(spark, window, crowded):
    ids = random.Random(0).sample(range(-500, 500), 150)
    rows = [
        (
            doc_id,
            generate_random_text(
                doc_id + 500, abs(doc_id) % 90, vocabulary=1 + doc_id % 4
            ),
        )
        for doc_id in ids
    ]
    assert_matches_brute_force(spark, rows, window, crowded=crowded)


def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch, no_broadcast):
    passage = generate_random_text(0, 52)
    original_search = repeated_passages.later_occurrences
    rows = [
        (
            seed,
            f"{generate_random_text(seed, 20)} {passage} {generate_random_text(seed + 10**4, 20)}",
        )
        for seed in range(1, 4000)
    ]

    def search_with_size_limit(shard, window):
        if len(shard) > 2500:
            raise MemoryError(len(shard))
        return original_search(shard, window)

    monkeypatch.setattr(repeated_passages, "later_occurrences", search_with_size_limit)
    assert_matches_brute_force(spark, rows, 50)


def test_handles_edge_case_rows_and_whitespace(spark):
    long_text = generate_random_text(1, 150_000)
    rows = [
        (None, "a b c"),
        (1, "a b c a b c"),
        (1, "a b c x y z"),
        (2, "first\n a\tb  c\n\nlast "),
        (3, "a b"),
        (4, None),
        (5, ""),
        (6, "A b c x y z"),
        (6, "A b c x y z"),
        (7, long_text),
        (8, f"{long_text} end"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window=3
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_spans") == [
        (None, "a b c", []),
        (1, "a b c a b c", []),
        (1, "a b c x y z", []),
        (2, "first\n last ", [[1, 4]]),
        (3, "a b", []),
        (4, "", []),
        (5, "", []),
        (6, "A ", [[1, 6]]),
        (6, "A ", [[1, 6]]),
        (7, long_text, []),
        (8, "end", [[0, 150_000]]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
