"""Check approximate aggregates and chart data against exact counts and bootstrap resampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_reference_sql,
)
from uncapped.operators import exploration, sketches
from uncapped.plans import audits, caps, ceilings
from uncapped.plans import exploration as exploration_jobs

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1


@PARAMETRIZE_DATA_DIRS
def test_cohort_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cohorts = run_reference_sql("monthly_rollup", data_dir).groupby(
        ["outlet_type", "outlet_size"]
    )["volume_liters"]
    estimates = ceilings.approx_cohort_ceiling(spark, data_dir).collect()
    assert len(estimates) == cohorts.ngroups
    for row in estimates:
        values = cohorts.get_group((row.outlet_type, row.outlet_size))
        assert row.n_outlet_months == len(values)
        assert_rank_within(values, row.approx_median, 0.5, 0.005)
        assert_rank_within(values, row.approx_p90, 0.9, 0.005)


@PARAMETRIZE_DATA_DIRS
def test_outlet_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    outlets = run_reference_sql("silver_transactions", data_dir).groupby("outlet_id")[
        "volume_liters"
    ]
    estimates = caps.approx_outlet_percentiles(spark, data_dir).collect()
    assert len(estimates) == outlets.ngroups
    for row in estimates:
        values = outlets.get_group(row.outlet_id)
        assert (row.n_rows, row.min_vol, row.max_vol) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_rank_within(values, row.approx_p10, 0.1, 0.01)
        assert_rank_within(values, row.approx_p90, 0.9, 0.01)


@PARAMETRIZE_DATA_DIRS
def test_monthly_reach_is_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = (
        run_sql("SELECT * FROM transactions_history", data_dir)
        .to_pandas()
        .replace({"": None})
    )
    expected = raw.groupby(
        ["distributor_id", "cal_year", "cal_month"], as_index=False
    ).agg(
        n_rows=("row_id", "size"),
        approx_outlets=("outlet_id", "nunique"),
        approx_skus=("sku_id", "nunique"),
    )
    assert_same_rows(audits.approx_monthly_reach(spark, data_dir), expected)


@pytest.mark.parametrize("distinct", [20_000, 400_000])
def test_approximate_distinct_is_accurate_and_invariant_to_duplicates_partitioning_and_order(
    spark, distinct
):
    values = spark.range(distinct, numPartitions=1).select(F.hex("id").alias("value"))
    variants = (
        values,
        values.union(values).repartition(7),
        values.orderBy(F.desc("value")),
    )
    estimates = {
        df.agg(sketches.approximate_distinct("value")).first()[0] for df in variants
    }
    assert list(estimates) == [pytest.approx(distinct, rel=0.05)]


def test_mean_ci_matches_bootstrap_for_skewed_volumes(spark):
    rng = np.random.default_rng(5)
    volumes = rng.lognormal(3, 1.6, 300)
    low, high = np.quantile(
        rng.choice(volumes, (40_000, len(volumes))).mean(axis=1), [0.025, 0.975]
    )
    volumes_df = spark.createDataFrame(
        pd.DataFrame({"outlet_type": "Kiosk", "volume_liters": volumes})
    )
    interval = exploration.compute_mean_ci_by_type(volumes_df).first()
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (low, high), abs=0.08 * interval.std_error
    )


def test_ci_collapses_to_mean_for_constant_volumes(spark):
    volumes_df = spark.createDataFrame(
        [("one", 2.0), *[("flat", 0.1)] * 7], ["outlet_type", "volume_liters"]
    )
    intervals = exploration.compute_mean_ci_by_type(volumes_df).filter(
        "ci_low = mean_volume AND ci_high = mean_volume"
    )
    assert collect_sorted_rows(intervals, "outlet_type", "std_error") == [
        ("flat", 0),
        ("one", None),
    ]


@PARAMETRIZE_DATA_DIRS
def test_ci_brackets_mean_for_each_outlet_type(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    intervals = exploration_jobs.type_mean_interval(spark, data_dir).toPandas()
    common_columns = ["outlet_type", "n_values", "mean_volume"]
    assert_same_rows(
        intervals[common_columns],
        run_reference_sql("volume_by_type", data_dir)[common_columns],
    )
    non_constant = intervals.query("std_error > 0")
    assert (
        non_constant.eval("(mean_volume - ci_low) / std_error")
        .between(0.96, 2.96)
        .all()
    )
    assert (
        non_constant.eval("(ci_high - mean_volume) / std_error")
        .between(0.96, 2.96)
        .all()
    )


def test_histogram_bins_include_lower_edge(spark):
    values = np.arange(101) * 0.07
    bins = (
        exploration.histogram(spark.createDataFrame(pd.DataFrame({"x": values})), "x")
        .orderBy("bin")
        .toPandas()
    )
    assert list(bins["n_values"]) == list(
        np.histogram(values, [*bins["lower_edge"], values.max()])[0]
    )


def test_constant_values_give_single_bin_and_empty_kde(spark):
    values = spark.createDataFrame([(2.5,)] * 3, ["x"])
    assert collect_sorted_rows(exploration.histogram(values, "x")) == [(1, 2.5, 2.5, 3)]
    assert exploration.estimate_kernel_density(values, "x").isEmpty()
