from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    create_source_df,
    stage_metrics,
)
from uncapped.functions.labels import OUTLET_TYPES
from uncapped.operators import cleaning, joins
from uncapped.operators.screening import (
    DUPLICATE_REASON,
    INCOMPLETE_REASON,
    ValidationChain,
)
from uncapped.sources import tables
from uncapped.sources.lake import FAILURE_REASON_COLUMN

NAN = float("nan")


def create_screening(spark, data_type, *values):
    return ValidationChain.of(
        spark.createDataFrame(
            list(enumerate(values, 1)), f"row_id long, value {data_type}"
        )
    )


def collect_failure_reasons(chain):
    return collect_sorted_rows(chain.rejected, "row_id", FAILURE_REASON_COLUMN)


def test_deduplicate_keeps_first_occurrence_and_reports_all_occurrences(spark):
    chain = create_screening(spark, "string", "a", "a", "b", "", None).deduplicate()
    assert collect_sorted_rows(chain.kept) == [(1, "a"), (3, "b"), (4, None)]
    assert collect_failure_reasons(chain) == [
        (row_id, DUPLICATE_REASON) for row_id in (1, 2, 4, 5)
    ]


def test_deduplicate_ignores_lineage_columns(spark):
    df = spark.createDataFrame(
        [(1, "a", "x.csv"), (2, "a", "y.csv")], ["row_id", "value", "_source_file"]
    )
    assert collect_sorted_rows(ValidationChain.of(df).deduplicate().kept) == [
        (1, "a", "x.csv")
    ]


def test_null_and_nan_are_missing_but_zero_is_not(spark):
    assert collect_failure_reasons(
        create_screening(spark, "double", None, NAN, 0.0).require_complete()
    ) == [(1, INCOMPLETE_REASON), (2, INCOMPLETE_REASON)]


def test_range_check_is_inclusive_and_allows_missing_values(spark):
    chain = create_screening(
        spark, "double", -1.0, 0.0, None, NAN, 5.0, 5.5
    ).require_range("value", 0, 5)
    assert collect_failure_reasons(chain) == [
        (1, "value_out_of_range"),
        (6, "value_out_of_range"),
    ]


def test_position_check_rejects_incomplete_out_of_range_and_origin_coordinates(spark):
    positions = [(0.0, 0.0), (0.0, 80.0), (90.0, 180.0), (91.0, 80.0), (None, 80.0)]
    raw_df = create_source_df(
        spark,
        tables.COORDINATES,
        [(row_id, "O", *position) for row_id, position in enumerate(positions, 1)],
    )
    assert collect_sorted_rows(
        ValidationChain.of(raw_df).require_position().kept, "row_id"
    ) == [(2,), (3,)]


def test_foreign_key_check_ignores_duplicate_parents_and_rejects_null_keys(spark):
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    chain = create_screening(spark, "string", "a", "A", None).require_parent(
        "value", parent_df, "key"
    )
    assert collect_sorted_rows(chain.kept) == [(1, "a")]
    assert collect_failure_reasons(chain) == [
        (2, "invalid_fk_value"),
        (3, "invalid_fk_value"),
    ]


def test_rules_use_cast_values_and_rejected_rows_keep_raw_strings(spark):
    chain = (
        create_screening(spark, "string", "10", "ten", None, "-2")
        .cast("value", "int")
        .require_range("value", low=0)
    )
    assert collect_sorted_rows(chain.kept) == [(1, 10), (3, None)]
    assert collect_sorted_rows(chain.rejected) == [
        (2, "ten", "value_type_mismatch"),
        (4, "-2", "value_out_of_range"),
    ]


def test_parse_dates_rejects_invalid_and_malformed_dates(spark):
    chain = create_screening(
        spark, "string", "2024-02-29", "2023-02-29", "2024-2-9", "2024-02-09 "
    ).parse_dates("value")
    assert collect_sorted_rows(chain.kept) == [(1, date(2024, 2, 29))]
    assert collect_sorted_rows(chain.rejected, "row_id", "value") == [
        (2, "2023-02-29"),
        (3, "2024-2-9"),
        (4, "2024-02-09 "),
    ]


def test_parse_dates_accepts_custom_format(spark):
    chain = create_screening(spark, "string", "17/08/2024", "31/02/2024").parse_dates(
        "value", "dd/MM/yyyy"
    )
    assert collect_sorted_rows(
        chain.kept.selectExpr("CAST(value AS timestamp_ntz)")
    ) == [(datetime(2024, 8, 17),)]


def test_rejected_reports_first_failed_rule_and_violations_reports_all(spark):
    chain = (
        create_screening(spark, "string", None)
        .require_complete()
        .require_known("value", OUTLET_TYPES)
    )
    assert collect_failure_reasons(chain) == [(1, INCOMPLETE_REASON)]
    assert collect_sorted_rows(chain.violations, FAILURE_REASON_COLUMN) == [
        (INCOMPLETE_REASON,),
        ("value_unknown_value",),
    ]


def test_clean_labels_trims_corrects_and_is_idempotent(spark):
    cleaned = create_screening(
        spark, "string", "Bakry", " eatery\t\n", "smmt", "HOTEL", "a b"
    ).clean_labels("value", OUTLET_TYPES)
    assert [label for _, label in collect_sorted_rows(cleaned.kept)] == [
        "Bakery",
        "Eatery",
        "SMMT",
        "HOTEL",
        "a b",
    ]
    assert collect_sorted_rows(
        cleaned.clean_labels("value", OUTLET_TYPES).kept
    ) == collect_sorted_rows(cleaned.kept)


def test_transaction_key_is_dropped_when_first_occurrence_is_incomplete(spark):
    key = ("O", 2024, 1, "D", "K")
    chain = cleaning.screen_transactions(
        create_source_df(
            spark, tables.TRANSACTIONS, [(2, *key, 1.0, 1.0), (1, *key, None, 1.0)]
        ),
        create_source_df(spark, tables.COORDINATES, [(1, "O")]),
        create_source_df(spark, tables.SEASONALITY, [(1, "D")]),
    )
    assert chain.kept.isEmpty()
    assert collect_failure_reasons(chain) == [
        (1, DUPLICATE_REASON),
        (1, INCOMPLETE_REASON),
        (2, DUPLICATE_REASON),
    ]


def test_conflicting_outlet_rows_are_kept_unless_deduplicated_by_outlet_id(spark):
    raw_df = create_source_df(
        spark,
        tables.OUTLETS,
        [(1, "O", "Kiosk", "Small", 1), (2, "O", "Hotel", "Small", 1)],
    )
    coordinates_df = create_source_df(spark, tables.COORDINATES, [(1, "O")])
    assert collect_sorted_rows(
        cleaning.screen_outlets(raw_df, coordinates_df).kept, "row_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        cleaning.screen_outlets(raw_df, coordinates_df, keys=["outlet_id"]).kept,
        "row_id",
    ) == [(1,)]


def test_foreign_key_check_avoids_full_shuffle_above_broadcast_threshold(spark):
    df = spark.range(200_000).selectExpr("id AS row_id", "nullif(id div 100, 7) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), stage_metrics(
        spark
    ) as stages:
        rejected = collect_failure_reasons(
            ValidationChain.of(df).require_parent("id", spark.range(1, 2000))
        )
    assert rejected == [
        (row_id, "invalid_fk_id") for row_id in (*range(100), *range(700, 800))
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20_000


@pytest.mark.parametrize("words", [1, 1000])
def test_prefilter_does_not_change_deduplication_results_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    key_expr = (
        "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id % 4500) END AS key"
    )
    chain = ValidationChain.of(
        spark.range(5000).selectExpr(
            "-id AS row_id", key_expr, "id AS _slot", "id AS `a.b`"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        prefiltered = chain.deduplicate(["key"], sift=True)
        baseline = chain.deduplicate(["key"])
        assert_same_rows(prefiltered.kept, baseline.kept)
        assert_same_rows(prefiltered.rejected, baseline.rejected)
        assert (prefiltered.suspects.count() < 1300) == (words > 1)
