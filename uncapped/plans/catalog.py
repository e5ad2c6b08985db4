"""Track which tables are stored in a lake and whether they are up to date.

Each stored table has a version: a hash of the source files, cleaning rules, streaming batches and corrections it was
built from. A table is reused only if that version matches its current inputs, so stale or partially written tables are
never read, and an interrupted job can resume from the tables it completed.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from uncapped.operators.cleaning import CleaningRules
from uncapped.sources import files, tables
from uncapped.sources.lake import GOLD, SILVER, Lake
from uncapped.sources.ledger import Ledger
from uncapped.sources.progress import compute_fingerprint
from uncapped.sources.tables import (
    COORDINATES,
    HOLIDAYS,
    MAP_TABLES,
    OUTLETS,
    SALES_SOURCES,
    SEASONALITY,
    TRANSACTIONS,
)

# Records a lake's source folders and cleaning rules for downstream jobs that receive only the lake path.
_PROVENANCE_FILE = "_origin.json"


class TableSpec(NamedTuple):
    """A table's location in the lake, source dependencies and partition column."""

    layer: str
    folder: str
    sources: tuple[str, ...]
    partition_by: str | None = None


_SALES_DEPENDENCIES = (TRANSACTIONS, COORDINATES, SEASONALITY)

# Cleaned sources are keyed by source name, and derived tables by their Warehouse attribute name.
TABLE_SPECS = {
    HOLIDAYS: TableSpec(SILVER, HOLIDAYS, (HOLIDAYS,)),
    COORDINATES: TableSpec(SILVER, COORDINATES, (COORDINATES,)),
    SEASONALITY: TableSpec(SILVER, SEASONALITY, (SEASONALITY,)),
    OUTLETS: TableSpec(SILVER, OUTLETS, (OUTLETS, COORDINATES)),
    TRANSACTIONS: TableSpec(SILVER, TRANSACTIONS, _SALES_DEPENDENCIES, "cal_year"),
    "statistics": TableSpec(SILVER, "outlet_stats", _SALES_DEPENDENCIES),
    "place_counts": TableSpec(GOLD, "poi_features", (COORDINATES, *MAP_TABLES)),
    "gold": TableSpec(
        GOLD, "master_features", (*SALES_SOURCES, *MAP_TABLES), "cal_year"
    ),
    "peer_ceilings": TableSpec(GOLD, "peer_ceilings", (*_SALES_DEPENDENCIES, OUTLETS)),
    "gold_with_peers": TableSpec(
        GOLD, "gold_with_peers", (*SALES_SOURCES, *MAP_TABLES), "cal_year"
    ),
    "targets": TableSpec(GOLD, "outlet_targets", (*_SALES_DEPENDENCIES, OUTLETS)),
}


class Catalog:
    """Resolve the source tables in ``data_dir`` and the tables stored there or in the output ``lake``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake: Lake | None = None,
        rules: CleaningRules | None = None,
    ):
        self.spark = spark
        self.lake = lake
        self.lakes = list(
            {
                entry.root: entry
                for entry in filter(None, [Lake(spark, data_dir), lake])
            }.values()
        )
        provenance = [
            json.loads(
                files.read_marker(spark, f"{entry.root}/{_PROVENANCE_FILE}") or "{}"
            )
            for entry in self.lakes
        ]
        self.folders = [data_dir, *provenance[0].get("folders", [])]
        self.rules = rules or CleaningRules(
            **(provenance[0] | provenance[-1]).get("rules", {})
        )
        self._fingerprint = cache(
            lambda table: compute_fingerprint(spark, [self.source_path(table)], None)
        )

    def source(self, table: str) -> DataFrame:
        """Read a source table."""
        return tables.read_table(self.spark, self._folder_of(table), table)

    def source_path(self, table: str) -> str:
        """Return the path of a source table."""
        return tables.resolve_table_path(self.spark, self._folder_of(table), table)

    def amended(self, history: DataFrame) -> DataFrame:
        """Apply subsequent streaming batches and corrections to the cleaned transaction history."""
        return reduce(lambda df, lake: Ledger(lake).current(df), self.lakes, history)

    def version(self, name: str) -> str:
        """Compute a table's expected version from its current inputs."""
        sources = TABLE_SPECS[name].sources
        rules = {HOLIDAYS: self.rules.holiday_format, OUTLETS: self.rules.strict_labels}
        hash_inputs = [
            (self._fingerprint(table), rules.get(table)) for table in sources
        ]
        if TRANSACTIONS in sources and name != TRANSACTIONS:
            hash_inputs += sorted(
                {state for lake in self.lakes if any(state := Ledger(lake).state())}
            )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def find(self, name: str) -> DataFrame | None:
        """Read a stored table, or return ``None`` if no lake has its current version."""
        for lake in reversed(self.lakes):
            if self.holds(lake, name):
                return lake.read(*TABLE_SPECS[name][:2])
            if name == TRANSACTIONS and self._is_current(
                Ledger(lake).refresh_version(), name
            ):
                return Ledger(lake).refreshed.read()
        return None

    def holds(self, lake: Lake, name: str) -> bool:
        """Return whether ``lake`` contains the current version of a table."""
        return self._is_current(lake.version(*TABLE_SPECS[name][:2]), name)

    def store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a table to the output lake if it is missing or stale, and return the stored table."""
        spec = TABLE_SPECS[name]
        if self.holds(self.lake, name):
            return self.lake.read(spec.layer, spec.folder)
        version = self.version(name)
        return self.lake.write(
            build(), spec.layer, spec.folder, version, spec.partition_by
        )

    def record_origin(self) -> None:
        """Record the source folders and cleaning rules in the output lake so downstream jobs can use it as input."""
        folders = dict.fromkeys(
            files.qualify_path(self.spark, folder) for folder in self.folders
        )
        provenance = {"folders": list(folders), "rules": asdict(self.rules)}
        files.write_marker(
            self.spark, f"{self.lake.root}/{_PROVENANCE_FILE}", json.dumps(provenance)
        )

    def _is_current(self, version: str | None, name: str) -> bool:
        return version is not None and version == self.version(name)

    def _folder_of(self, table: str) -> str:
        for folder in self.folders[:-1]:
            if files.exists(
                self.spark, tables.resolve_table_path(self.spark, folder, table)
            ):
                return folder
        return self.folders[-1]
