import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from uncapped.operators.percentiles import (
    compute_percentiles_by_group_index,
    compute_exact_percentile,
    aggregate_with_percentiles,
)

FRACTIONS = {"least": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "greatest": 1.0}
MAX_IN_MEMORY_VALUES = 20


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=3001),
        "tied": rng.choice([0.0, 0.0, 0.0, 1.0, 7.5], 2000),
        "constant": np.full(500, 0.1),
        "far apart": np.concatenate(
            [rng.random(400) * 1e-9, 1e6 + rng.random(400) * 1e-3]
        ),
        "outlier": np.append(100 + rng.random(1500) * 1e-6, 1e15),
        "small": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([4.0]),
    }
    pdf = pd.concat(
        [
            pd.DataFrame({"name": name, "value": values})
            for name, values in groups.items()
        ]
    )
    return pdf.assign(
        other=rng.normal(size=len(pdf)), times=rng.integers(1, 9, len(pdf))
    )


def compute_numpy_percentiles(samples: pd.DataFrame) -> pd.DataFrame:
    groups = samples.groupby("name")["value"]
    return pd.DataFrame(
        {name: groups.agg(np.quantile, p) for name, p in FRACTIONS.items()}
    ).reset_index()


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"max_held_values": MAX_IN_MEMORY_VALUES},
        {"max_held_values": MAX_IN_MEMORY_VALUES, "many_groups": True},
    ],
)
def test_percentiles_match_numpy(spark, samples, options):
    result_df = aggregate_with_percentiles(
        spark.createDataFrame(samples), ["name"], {"value": FRACTIONS}, **options
    )
    assert_same_rows(result_df, compute_numpy_percentiles(samples))


def test_weights_are_equivalent_to_repeating_rows(spark, samples, no_broadcast):
    df = spark.createDataFrame(samples)
    result_df = aggregate_with_percentiles(
        df,
        ["name"],
        {"value": FRACTIONS},
        weight="times",
        max_held_values=MAX_IN_MEMORY_VALUES,
    )
    assert_same_rows(
        result_df,
        compute_numpy_percentiles(
            samples.iloc[np.arange(len(samples)).repeat(samples["times"])]
        ),
    )


def test_distinct_values_are_bounded_without_affecting_other_aggregates(spark, samples):
    percentile_specs = {"value": {"median": 0.5}, "other": {"other_median": 0.5}}
    extra_aggs = F.count_distinct("_value").alias("held"), F.sum("value").alias("total")
    result_pdf = aggregate_with_percentiles(
        spark.createDataFrame(samples),
        ["name"],
        percentile_specs,
        *extra_aggs,
        max_held_values=MAX_IN_MEMORY_VALUES
    ).toPandas()
    expected_pdf = samples.groupby("name", as_index=False).agg(
        total=("value", "sum"),
        median=("value", "median"),
        other_median=("other", "median"),
    )
    assert result_pdf["held"].max() <= MAX_IN_MEMORY_VALUES
    assert_same_rows(result_pdf.drop(columns="held"), expected_pdf)


def test_groups_null_keys_ignores_missing_values_and_includes_infinities(spark):
    values = [
        *map(float, range(101)),
        None,
        float("nan"),
        float("inf"),
        float("inf"),
        float("inf"),
        float("-inf"),
    ]
    df = spark.createDataFrame(
        [*[(None, v) for v in values], *[("void", None)] * 30],
        "name string, value double",
    )
    result_df = aggregate_with_percentiles(
        df, ["name"], {"value": {"median": 0.5}}, max_held_values=MAX_IN_MEMORY_VALUES
    )
    assert dict(result_df.collect()) == {None: 51.0, "void": None}


def test_exact_percentile_of_ungrouped_column(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "value int")
    assert compute_exact_percentile(df, "value", 0.9) == pytest.approx(7.9)
    assert compute_exact_percentile(df.filter("value > 10"), "value", 0.9) is None


@pytest.mark.parametrize("fraction", [0.5, 0.92])
def test_percentiles_by_group_index_match_numpy(spark, samples, fraction):
    indexed_pdf = samples.assign(number=2 * pd.factorize(samples["name"])[0])
    df = spark.createDataFrame(indexed_pdf)
    result = compute_percentiles_by_group_index(
        df, "number", "value", fraction, "times", max_held_values=MAX_IN_MEMORY_VALUES
    )
    repeated_pdf = indexed_pdf.iloc[
        np.arange(len(indexed_pdf)).repeat(indexed_pdf["times"])
    ]
    assert result == pytest.approx(
        repeated_pdf.groupby("number")["value"].agg(np.quantile, fraction).to_dict(),
        rel=1e-12,
    )
