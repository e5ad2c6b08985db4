"""Tables shared across jobs, each computed lazily and at most once per job."""

from __future__ import annotations

import threading
from collections import defaultdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from uncapped.models import clustering
from uncapped.operators import (
    cleaning,
    constraints,
    enrichment,
    features,
    peers,
    sales,
    targets,
)
from uncapped.operators.cleaning import CleaningRules
from uncapped.operators.places import PoiIndex
from uncapped.operators.screening import ValidationChain
from uncapped.plans import catalog
from uncapped.plans.catalog import Catalog
from uncapped.session import run_concurrently
from uncapped.sources import tables
from uncapped.sources.lake import COMPRESSION_CODEC, Lake
from uncapped.sources.scratch import materialize


class derived_table(cached_property):
    """A thread-safe cached property that reads an up-to-date table from a lake, or otherwise computes it once."""

    def __get__(self, warehouse, owner=None):
        if warehouse is None:
            return self
        with warehouse.locks[self.attrname]:
            if (
                self.attrname in catalog.TABLE_SPECS
                and (stored := warehouse.catalog.find(self.attrname)) is not None
            ):
                return vars(warehouse).setdefault(self.attrname, stored)
            return super().__get__(warehouse, owner)


class Warehouse:
    """The dependency graph from the source tables to the training DataFrames.

    Tables that are up to date in a lake are read from it. Other tables used by multiple steps are materialized in
    shared scratch storage. The cleaned transactions are by far the largest table, so they are materialized only when
    ``reuse_transactions`` is set.
    """

    def __init__(self, table_catalog: Catalog, reuse_transactions: bool = False):
        self.catalog = table_catalog
        self.spark = table_catalog.spark
        self.source = table_catalog.source
        self.reuse_transactions = reuse_transactions
        self.locks = defaultdict(threading.Lock)
        self._silver = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        reuse_transactions: bool = False,
        lake: Lake | None = None,
        rules: CleaningRules | None = None,
    ) -> Warehouse:
        """Open a warehouse over a folder of source tables or an existing lake, writing output tables to ``lake``."""
        return cls(Catalog(spark, str(data_dir), lake, rules), reuse_transactions)

    def store(self, name: str) -> DataFrame:
        """Write a table to the lake if it is missing or stale. Downstream steps read the stored copy."""
        setattr(self, name, self.catalog.store(name, partial(getattr, self, name)))
        return getattr(self, name)

    def together(self, *names: str) -> list:
        """Return the named tables, running their independent steps concurrently."""
        return run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )

    def screening(self, table: str, sift: bool = True) -> ValidationChain:
        """Build the validation chain for a sales source. ``sift`` is passed through to transaction deduplication."""
        raw = self.source(table)
        rules = self.catalog.rules
        load_parent_tables = partial(self.together, "coordinates", "seasonality")
        chain_builders = {
            tables.TRANSACTIONS: lambda: cleaning.screen_transactions(
                raw, *load_parent_tables(), sift
            ),
            tables.OUTLETS: lambda: cleaning.screen_outlets(
                raw, self.coordinates, strict_labels=rules.strict_labels
            ),
            tables.COORDINATES: lambda: cleaning.screen_coordinates(raw),
            tables.SEASONALITY: lambda: cleaning.screen_seasonality(raw),
            tables.HOLIDAYS: lambda: cleaning.screen_holidays(
                raw, rules.holiday_format
            ),
        }
        return chain_builders[table]()

    def silver(self, table: str) -> DataFrame:
        """Return the current cleaned rows of a sales source, including any extra columns."""
        with self.locks[table]:
            if table not in self._silver:
                df = self.catalog.find(table)
                if df is None:
                    is_reused = self.reuse_transactions or table != tables.TRANSACTIONS
                    df = self.screening(table, sift=is_reused).kept.drop(
                        *tables.LINEAGE_COLUMNS
                    )
                    df = materialize(df, codec=COMPRESSION_CODEC) if is_reused else df
                df = df.drop(*tables.LINEAGE_COLUMNS)
                self._silver[table] = (
                    self.catalog.amended(df) if table == tables.TRANSACTIONS else df
                )
            return self._silver[table]

    def _core(self, table: str) -> DataFrame:
        return self.silver(table).select(*tables.get_core_columns(table))

    @derived_table
    def holidays(self) -> DataFrame:
        """The silver holidays."""
        return self._core(tables.HOLIDAYS)

    @derived_table
    def coordinates(self) -> DataFrame:
        """The silver coordinates."""
        return self._core(tables.COORDINATES)

    @derived_table
    def seasonality(self) -> DataFrame:
        """The silver season labels."""
        return self._core(tables.SEASONALITY)

    @derived_table
    def outlets(self) -> DataFrame:
        """The silver outlet master."""
        return self._core(tables.OUTLETS)

    @derived_table
    def transactions(self) -> DataFrame:
        """The silver transactions."""
        return self._core(tables.TRANSACTIONS)

    @derived_table
    def profiles(self) -> DataFrame:
        """One row per outlet in the outlet master."""
        return sales.build_outlet_profiles(self.outlets)

    @derived_table
    def positions(self) -> DataFrame:
        """Each outlet's latitude and longitude."""
        return self.coordinates.drop("row_id")

    @derived_table
    def place_map(self) -> PoiIndex:
        """The index of projected POI points and shapes."""
        return PoiIndex.prepare(
            self.source(tables.MAP_POINTS), self.source(tables.MAP_SHAPES)
        )

    @derived_table
    def place_counts(self) -> DataFrame:
        """Each outlet's nearby POI counts."""
        return self.surroundings.drop("latitude", "longitude")

    @derived_table
    def surroundings(self) -> DataFrame:
        """Each outlet's coordinates and nearby POI counts."""
        if (stored := self.catalog.find("place_counts")) is not None:
            return self.positions.join(stored, "outlet_id")
        poi_index, positions = self.together("place_map", "positions")
        return materialize(poi_index.count_around(positions))

    @derived_table
    def gold(self) -> DataFrame:
        """The transactions enriched with all outlet-level and month-level attributes."""
        if (stored := self._gold_without_peers()) is not None:
            return stored
        return self._enriched(
            self.together("surroundings", "transactions", "outlets", "holidays")[0]
        )

    def _gold_without_peers(self) -> DataFrame | None:
        """Derive gold from the stored ``gold_with_peers``, which has the same rows, to avoid rejoining transactions."""
        enriched, statistics = map(self.catalog.find, ("gold_with_peers", "statistics"))
        if enriched is None or statistics is None:
            return None
        stat_columns = statistics.drop("outlet_id").columns
        # An extra column whose name collides with a statistic is prefixed in gold_with_peers, but must not be in gold.
        prefixed_columns = {
            f"{table}_{name}" for table in tables.SALES_SOURCES for name in stat_columns
        }
        if prefixed_columns.intersection(map(str.lower, enriched.columns)):
            return None
        return enriched.drop(*stat_columns, "peer_group", *peers.CEILING_COLUMNS)

    def _enriched(self, outlet_features: DataFrame) -> DataFrame:
        transactions, outlets, seasonality = map(
            self.silver, (tables.TRANSACTIONS, tables.OUTLETS, tables.SEASONALITY)
        )
        reserved_columns = ("peer_group", *peers.CEILING_COLUMNS)
        return enrichment.master_features(
            transactions,
            outlets,
            outlet_features,
            seasonality,
            self.holidays,
            reserved_columns,
        )

    @derived_table
    def rollup(self) -> DataFrame:
        """Monthly totals and peak volume for outlets in the outlet master, left unmaterialized for single-pass jobs."""
        return sales.monthly_rollup(self.transactions, self.profiles)

    @derived_table
    def monthly(self) -> DataFrame:
        """Materialized monthly totals for outlets in the outlet master, with each month's first and last distributor."""
        return materialize(
            sales.join_outlet_profiles(
                sales.aggregate_outlet_months_with_distributors(self.transactions),
                self.profiles,
            )
        )

    @derived_table
    def distributors(self) -> DataFrame:
        """The latest distributor of each outlet in ``monthly``."""
        return sales.get_latest_distributors(self.monthly)

    @derived_table
    def censoring(self) -> DataFrame:
        """The censoring signals of each outlet in ``monthly``."""
        return targets.compute_censoring_signals(self.monthly)

    @derived_table
    def cohorts(self) -> DataFrame:
        """The volume ceiling of each cohort (outlet type and size)."""
        return targets.compute_cohort_ceilings(self.monthly)

    @derived_table
    def targets(self) -> DataFrame:
        """Each outlet's uncensored monthly ceiling."""
        return targets.outlet_targets(self.censoring, self.cohorts, self.coordinates)

    @derived_table
    def outlook(self) -> DataFrame:
        """Each outlet's target, latest distributor and that distributor's January multiplier."""
        outlet_targets = self.targets.select("outlet_id", "target")
        return targets.with_season_multiplier(
            outlet_targets, self.distributors, self.seasonality
        )

    @derived_table
    def signals(self) -> DataFrame:
        """Each outlet's constraint signals and flag."""
        return materialize(constraints.compute_constraint_signals(self.transactions))

    @derived_table
    def volume_spread(self) -> DataFrame:
        """Each outlet's lower and upper percentiles of transaction volume."""
        return materialize(constraints.volume_spread(self.transactions))

    @derived_table
    def statistics(self) -> DataFrame:
        """Each outlet's constraint signals combined with its volume percentiles."""
        return constraints.build_outlet_statistics(
            *self.together("signals", "volume_spread")
        )

    @derived_table
    def flags(self) -> DataFrame:
        """Each outlet's constraint flag and maximum transaction volume."""
        stored = self.catalog.find("statistics")
        return (self.signals if stored is None else stored).select(
            "outlet_id", "is_constrained", "max_vol"
        )

    @derived_table
    def peer_ceilings(self) -> DataFrame:
        """The benchmarks of each peer group."""
        return peers.peer_ceilings(self.transactions, self.outlets, self.flags)

    @derived_table
    def gold_with_statistics(self) -> DataFrame:
        """The gold table with outlet statistics."""
        if (stored := self.catalog.find("gold_with_peers")) is not None:
            return stored
        location_features, statistics, *_ = self.together(
            "surroundings", "statistics", "outlets", "holidays"
        )
        return self._enriched(location_features.join(statistics, "outlet_id"))

    @derived_table
    def gold_with_peers(self) -> DataFrame:
        """The gold table with outlet statistics and peer benchmarks."""
        return peers.with_peer_ceilings(
            *self.together("gold_with_statistics", "peer_ceilings")
        )

    @derived_table
    def calendar_months(self) -> DataFrame:
        """The outlet-months that have a valid calendar month, with their peer group."""
        return features.calendar_months(self.monthly)

    @derived_table
    def month_frame(self) -> DataFrame:
        """The valid outlet-months with their constraint label."""
        return features.with_constraint_label(
            *self.together("calendar_months", "flags")
        )

    @derived_table
    def month_features(self) -> DataFrame:
        """The valid outlet-months with their historical and peer features."""
        return features.with_volume_features(self.calendar_months)

    @derived_table
    def monthly_training(self) -> DataFrame:
        """The training data for the constraint and frontier models."""
        return features.build_monthly_training_frame(
            *self.together("month_features", "flags", "surroundings", "holidays")
        )

    @derived_table
    def peer_pattern_training(self) -> DataFrame:
        """The training data for the peer-pattern model."""
        return features.build_peer_pattern_frame(self.gold_with_statistics)

    @derived_table
    def clustered_targets(self) -> DataFrame:
        """The targets with each outlet's geographic cluster."""
        return clustering.with_geo_clusters(self.targets)

    @derived_table
    def potential_training(self) -> DataFrame:
        """The training data for the potential model."""
        outlet_targets, location_features = self.together(
            "clustered_targets", "surroundings"
        )
        return materialize(
            outlet_targets.join(
                location_features.drop("latitude", "longitude"), "outlet_id"
            )
        )
