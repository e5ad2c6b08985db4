from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_random_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from uncapped.llm.corpus import IdSet
from uncapped.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates

LONG_TEXT = generate_random_text(1, 200_000)
ROWS = [
    (5, "a  b\n"),
    (3, "a\tb "),
    (3, "a\tb "),
    (None, "a b "),
    (4, "a b"),
    (7, None),
    (6, ""),
    (8, LONG_TEXT),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
    (None, "nameless"),
]
EXPECTED_ROWS = [
    (None, None, 1, True),
    (None, 3, 4, False),
    (3, 3, 4, True),
    (3, 3, 4, True),
    (4, 4, 1, True),
    (5, 3, 4, False),
    (6, 6, 2, True),
    (7, 6, 2, False),
    (8, 8, 2, True),
    (9, 8, 2, False),
    (10, 10, 1, True),
]
COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_marks_every_row_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    marked_df = mark_exact_duplicates(docs)
    assert collect_sorted_rows(marked_df, *COLUMNS) == EXPECTED_ROWS
    assert marked_df.columns == [*docs.columns, "group_size"]


def test_hash_collisions_are_resolved_by_comparing_content(spark, no_broadcast):
    marked_df = mark_exact_duplicates(
        documents(spark, ROWS), content_hash=lambda content: F.length(content) % 2
    )
    assert collect_sorted_rows(marked_df, *COLUMNS) == EXPECTED_ROWS


def test_deduplication_keeps_one_unmodified_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        ROWS[index] for index in (10, 1, 4, 6, 7, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()


def test_id_set_membership_is_exact_for_null_and_boundary_ids(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    docs = documents(spark, list(zip(ids)))
    id_set = IdSet(documents(spark, list(zip(ids[::2]))))
    assert collect_sorted_rows(id_set.members(docs), "doc_id") == list(zip(ids[::2]))
    assert collect_sorted_rows(id_set.others(docs), "doc_id") == list(zip(ids[1::2]))
