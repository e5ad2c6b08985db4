"""Peer benchmarks computed from unconstrained outlets with the same type and distributor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncapped.functions.labels import peer_group
from uncapped.functions.names import named
from uncapped.operators.joins import lookup_join
from uncapped.operators.percentiles import aggregate_with_percentiles
from uncapped.operators.ranking import with_group_rank
from uncapped.sources.scratch import materialize

CEILING_PERCENTILES = {"peer_p90_unconstrained": 0.9, "peer_median_unconstrained": 0.5}
CEILING_COLUMNS = (*CEILING_PERCENTILES, "peer_n_unconstrained")


def peer_ceilings(
    transactions: DataFrame, outlets: DataFrame, signals: DataFrame
) -> DataFrame:
    """Compute ``max_vol`` percentiles of unconstrained outlets per peer group, weighted by their gold rows in it.

    Weights come from pre-aggregated row counts, which avoids building the gold rows.
    """
    transaction_counts = transactions.groupBy("outlet_id", "distributor_id").agg(
        F.count("*").alias("n_rows")
    )
    outlet_counts = outlets.groupBy("outlet_id", "outlet_type").agg(
        F.count("*").alias("n_master_rows")
    )
    unconstrained_df = signals.filter(~F.col("is_constrained")).select(
        "outlet_id", "max_vol"
    )
    peer_outlets = transaction_counts.join(
        outlet_counts.join(unconstrained_df, "outlet_id"), "outlet_id"
    ).select(
        peer_group().alias("peer_group"),
        "outlet_id",
        "max_vol",
        (F.col("n_rows") * F.col("n_master_rows")).alias("gold_rows"),
    )
    group_size = F.sum("gold_rows").alias("peer_n_unconstrained")
    ceilings = aggregate_with_percentiles(
        materialize(peer_outlets),
        ["peer_group"],
        {"max_vol": CEILING_PERCENTILES},
        group_size,
        weight="gold_rows",
    )
    return ceilings.select("peer_group", *CEILING_COLUMNS)


def with_peer_ceilings(gold: DataFrame, ceilings: DataFrame) -> DataFrame:
    """Add the peer group and its ceilings to each gold row. Ceilings are null if the group has none."""
    keyed_df = gold.withColumn("peer_group", peer_group())
    joined_df = lookup_join(
        keyed_df, ceilings, ["peer_group"], "left", spread_by=["row_id"]
    )
    return joined_df.select(*map(named, keyed_df.columns), *CEILING_COLUMNS)


def compute_headroom(
    profiles: DataFrame,
    distributors: DataFrame,
    signals: DataFrame,
    ceilings: DataFrame,
) -> DataFrame:
    """Compute the gap from each constrained outlet's largest transaction to its peer ceiling, ranked per group."""
    constrained_df = (
        signals.filter("is_constrained")
        .join(profiles, "outlet_id")
        .join(distributors, "outlet_id")
    )
    outlet_volumes = materialize(
        constrained_df.select("outlet_id", peer_group().alias("peer_group"), "max_vol")
    )
    ranked_df = with_group_rank(
        outlet_volumes, ["peer_group"], ["max_vol", "outlet_id"], "group_rank"
    )
    headroom = F.col("peer_p90_unconstrained") - F.col("max_vol")
    return lookup_join(
        ranked_df, ceilings, ["peer_group"], "left", spread_by=["outlet_id"]
    ).select(
        "outlet_id",
        "peer_group",
        "max_vol",
        "peer_p90_unconstrained",
        F.when(headroom < 0, 0.0).otherwise(headroom).alias("headroom_liters"),
        "group_rank",
    )
