"""Check that a small incremental batch reads only a small fraction of the stored data."""

import os
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted_rows, create_source_df
from uncapped.operators.places import PoiIndex
from uncapped.operators.regions import RegionPartitionedMap
from uncapped.sources import tables
from uncapped.sources.batches import KeyedTable

RECEIVED_AT = datetime(2025, 12, 1)
HISTORY = [
    (n, f"O{n % 101}", 2023 + n % 24 // 12, n % 12 + 1, "D", "K", 5.0, 1.0, RECEIVED_AT)
    for n in range(1000)
]
LATE_ROW = [(5000, "O7", 2023, 1, "D", "late", 9.0, 1.0, RECEIVED_AT)]


@pytest.fixture
def files_read(monkeypatch) -> set[str]:
    scanned_files = set()
    original_scan = KeyedTable._scan

    def record_and_scan(table, layout, pieces, matching=None):
        scanned_files.update(original_scan(table, layout, pieces).inputFiles())
        return original_scan(table, layout, pieces, matching)

    monkeypatch.setattr(KeyedTable, "_scan", record_and_scan)
    return scanned_files


def test_single_outlet_lookup_prunes_map_partitions_without_missing_pois(spark):
    points = [
        (n, n // 100 * 0.02, n % 100 * 0.02, None, "school") for n in range(10_000)
    ]
    square = [
        [{"lon": lon, "lat": lat} for lon, lat in ((-9, -9), (9, -9), (9, 9), (-9, 9))]
    ]
    shapes = create_source_df(
        spark, tables.MAP_SHAPES, [(1, True, square, None, "hospital")]
    )
    full_index = PoiIndex.prepare(
        create_source_df(spark, tables.MAP_POINTS, points), shapes
    )
    partitioned_map = RegionPartitionedMap(full_index)
    outlet = create_source_df(spark, tables.COORDINATES, [(1, "O", 1.031, 1.031)])
    counts = partitioned_map.near(outlet, 3000).count_around(outlet, [3000])
    assert_same_rows(counts, full_index.count_around(outlet, [3000]))
    assert collect_sorted_rows(counts, "poi_school_3000m", "poi_hospital_3000m") == [
        (4, 1)
    ]

    nearby_df = partitioned_map.pieces_near(outlet, 3000)
    plan = nearby_df._jdf.queryExecution().simpleString()
    (scanned_partitions,) = re.findall(
        r"PartitionFilters: \[folder#\w+ IN \(([\d,]+)\)", plan
    )
    assert len(scanned_partitions.split(",")) <= 8 and nearby_df.count() < 300
