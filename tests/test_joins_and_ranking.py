import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    largest_partition_share,
    settings,
    stage_metrics,
)
from uncapped.operators.joins import (
    anti_join,
    block_join,
    fits_broadcast_threshold,
    lookup_join,
    semi_join,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have join key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, facts, how, no_broadcast
):
    lookup = spark.range(800).select(
        (F.col("id") % 700).alias("key"), F.col("id").alias("payload")
    )
    salted_df = lookup_join(facts, lookup, ["key"], how, spread_by=["id"])
    plain_df = facts.join(lookup, "key", how)
    assert_same_rows(salted_df, plain_df)
    assert (
        largest_partition_share(salted_df)
        < 0.15
        < 0.33
        < largest_partition_share(plain_df)
    )


@pytest.mark.parametrize(
    ("join", "how"), [(semi_join, "left_semi"), (anti_join, "left_anti")]
)
def test_prefiltered_join_matches_plain_join_and_shuffles_few_rows(
    spark, facts, join, how
):
    keys_df = spark.range(60).selectExpr("int(nullif(id % 50, 0)) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), stage_metrics(
        spark
    ) as stages:
        joined = join(facts, keys_df, ["key"]).toPandas()
    assert_same_rows(joined, facts.join(keys_df, "key", how))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3000


def test_only_small_table_fits_broadcast_threshold(spark):
    assert fits_broadcast_threshold(spark.range(1000))
    assert not fits_broadcast_threshold(spark.range(10**9))


def test_block_join_matches_plain_join_and_distributes_hot_key(spark):
    left = spark.range(900).select(
        F.when(F.col("id") < 600, F.col("id") % 2).otherwise(F.col("id")).alias("key"),
        "id",
    )
    right = spark.range(700).select(
        F.when(F.col("id") < 400, 0).otherwise(F.col("id")).alias("key"), F.hex("id")
    )
    joined = block_join(left, right, ["key"], block_rows=32)
    assert_same_rows(joined, left.join(right, "key"))
    assert largest_partition_share(joined) < 0.15
