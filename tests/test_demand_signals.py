"""Hand-computed cases for the flags, targets and features."""

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, create_source_df
from uncapped.operators import constraints, features, peers, sales, targets
from uncapped.sources import tables


def create_monthly_sales(spark, **volumes):
    """Create one transaction per outlet per month, over consecutive months."""
    rows = [
        (outlet, month, volume)
        for outlet, series in volumes.items()
        for month, volume in enumerate(series, 1)
    ]
    transactions = [
        (n, outlet, 2024, month, "D", "K", float(v), 1.0)
        for n, (outlet, month, v) in enumerate(rows)
    ]
    return create_source_df(spark, tables.TRANSACTIONS, transactions)


def create_kiosk_outlets(spark, *outlet_ids):
    return create_source_df(
        spark,
        tables.OUTLETS,
        [(n, outlet_id, "Kiosk", "Small", n) for n, outlet_id in enumerate(outlet_ids)],
    )


def test_censoring_requires_two_signals(spark):
    volumes = {"flat": [50, 50, 50], "new": [50], "idle": [0], "free": [10, 20, 70]}
    monthly = sales.monthly_rollup(
        create_monthly_sales(spark, **volumes),
        sales.build_outlet_profiles(create_kiosk_outlets(spark, *volumes)),
    )
    assert collect_sorted_rows(
        targets.compute_censoring_signals(monthly),
        "outlet_id",
        "cv",
        "repeat_r",
        "round_r",
        "is_censored",
    ) == [
        ("flat", 0, pytest.approx(2 / 3), 1, True),
        ("free", pytest.approx(0.964365), 0, 1, False),
        ("idle", 0, 0, 1, True),
        ("new", None, 0, 1, False),
    ]


def test_score_at_threshold_is_not_constrained(spark):
    signals = constraints.compute_constraint_signals(
        create_monthly_sales(
            spark, flat=[50, 50, 50], new=[7], idle=[0, 0], near=[100, 95, 9, 0]
        )
    )
    assert collect_sorted_rows(
        signals,
        "outlet_id",
        "ceiling_hitting_rate",
        "constraint_score",
        "is_constrained",
    ) == [
        ("flat", 1, pytest.approx(0.95), True),
        ("idle", 1, 0.4, False),
        ("near", 0.5, pytest.approx(0.65), True),
        ("new", 1, pytest.approx(0.65), True),
    ]


def test_merged_moments_match_full_recompute(spark):
    old_df = create_monthly_sales(spark, a=[1, 5, 0], b=[0.1] * 3, c=[4])
    new_df = create_monthly_sales(spark, a=[9, 2], b=[0.1] * 4, c=[6], d=[3])
    merged = constraints.merge_moments(
        constraints.compute_volume_moments(new_df),
        constraints.compute_volume_moments(old_df),
    )
    assert_same_rows(merged, constraints.compute_volume_moments(old_df.union(new_df)))


def test_conflicting_master_rows_fan_out_sums_and_use_first_row_attributes(spark):
    monthly = sales.monthly_rollup(
        create_monthly_sales(spark, a=[3], unlisted=[5]),
        sales.build_outlet_profiles(create_kiosk_outlets(spark, "a", "a")),
    )
    assert collect_sorted_rows(
        monthly, "outlet_id", "volume_liters", "cooler_count"
    ) == [("a", 6, 0)]


def test_peers_are_weighted_by_transaction_count(spark):
    transactions = create_monthly_sales(spark, busy=[1] * 9, rare=[10], capped=[99])
    signals = [("busy", 1.0, False), ("rare", 10.0, False), ("capped", 99.0, True)]
    ceilings = peers.peer_ceilings(
        transactions,
        create_kiosk_outlets(spark, "busy", "rare", "capped"),
        spark.createDataFrame(signals, ["outlet_id", "max_vol", "is_constrained"]),
    )
    assert collect_sorted_rows(ceilings) == [("Kiosk_D", pytest.approx(1.9), 1, 10)]


def test_history_windows_use_calendar_months_across_gaps_and_year_boundaries(spark):
    rows = [
        ("a", 2023, 7, 6),
        ("a", 2023, 10, 3),
        ("a", 2023, 11, 9),
        ("a", 2024, 1, 1),
        ("b", 2023, 12, 50),
    ]
    features_df = features.with_history_features(
        spark.createDataFrame(rows, [*tables.OUTLET_MONTH_KEYS, "volume_liters"])
    )
    assert collect_sorted_rows(
        features_df.filter("cal_year = 2024"), "year_offset", *features.HISTORY_WINDOWS
    ) == [(1, None, 3, 6, 6, 6)]


def test_potential_is_floored_at_target_and_null_without_prediction(spark):
    cases = [
        (1, 100.0, 1.2, 90.0),
        (2, 100.0, 0.8, 90.0),
        (3, None, 1.0, 90.0),
        (4, -5.0, 1.0, -1.0),
        (5, 0.125, 1.0, 0.0),
    ]
    potentials = targets.with_potential(
        spark.createDataFrame(cases, ["case", "prediction", "season_mult", "target"])
    )
    assert [
        liters
        for _, liters in collect_sorted_rows(
            potentials, "case", "maximum_monthly_liters"
        )
    ] == [120, 90, None, 0, 0.12]
