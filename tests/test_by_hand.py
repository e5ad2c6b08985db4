"""Check jobs against hand-computed results on a tiny dataset.

Outlet A always sells 10 liters. B has varying volumes and changes distributor. C has two master rows, and U has none.
"""

from datetime import datetime
from math import nan, sqrt

import pytest

from tests.support import read_csv_report, write_tables
from uncapped.cli import discover_jobs

JANUARY = datetime(2024, 1, 31)
MARCH = datetime(2024, 3, 1)
NEXT_MARCH = datetime(2025, 3, 1)
SALES = [
    ("A", 2024, 1, "D1", 10, JANUARY),
    ("A", 2024, 2, "D1", 10, MARCH),
    ("A", 2025, 1, "D1", 10, NEXT_MARCH),
    ("B", 2024, 1, "D1", 0, JANUARY),
    ("B", 2024, 2, "D1", 41, MARCH),
    ("B", 2025, 1, "D2", 61, NEXT_MARCH),
    ("C", 2024, 1, "D1", 3, JANUARY),
    ("U", 2024, 13, "D1", 7, NEXT_MARCH),
    ("A", 2024, 1, "D1", 10, MARCH),
    ("A", 2024, 1, "D1", nan, MARCH),
    ("a", 2024, 1, None, 1, JANUARY),
]
RISKS = [(0, -0.5), (1, 0.05), (0, 0.1), (2, 1), (1, 3), (None, 0.5), (1, nan)]
TABLES = {
    "transactions_history": [
        (*key, "K", volume, 1, received_at) for *key, volume, received_at in SALES
    ],
    "outlet_master": [
        ("A", "Kiosk", "Small", 1),
        ("B", "Kiosk", "Small", 1),
        ("C", "Hotel", "Large", 1),
        ("C", "Bar", "Large", 1),
    ],
    "outlet_coordinates": [("A", 0, 180), ("B", 45, -90), ("C", -45, 1), ("U", 90, 0)],
    "distributor_seasonality": [
        ("D1", 2024, 1, "Moderate"),
        ("D1", 2024, 2, "moderate"),
        ("D2", 2025, 1, "Favorable"),
    ],
    "holiday_list": [
        ("2024-01-01", "Bank"),
        ("2024-01-01", "bank"),
        ("2024-01-01", "Bank"),
        ("2024-02-29", "Public"),
        ("2023-02-29", "Public"),
    ],
    "scored_pairs": [
        *(("constraint", "A", 2022, 1, *pair) for pair in RISKS),
        ("potential", "B", 2022, 1, 1, 100),
    ],
    "delivery_lines": [
        ("f", line)
        for line in ("header", "A,2026,1,D1,7,1.5,NA", "B,2026,Jan,D1,8,2,", "cut,off")
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    rows_by_table = {
        table: [(row_id, *row) for row_id, row in enumerate(rows, 1)]
        for table, rows in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), **rows_by_table)


def test_exploration_report_writes_column_summary_and_previews(
    spark, tiny_dir, tmp_path
):
    discover_jobs()["exploration_report"](spark, tiny_dir, tmp_path)
    columns = read_csv_report(tmp_path, "silver_columns").set_index(
        ["dataset", "column_name"]
    )
    assert len(columns) == 13
    assert list(columns.loc["transactions", "volume_liters"]) == ["float", 8, 8]
    assert list(columns.loc["outlets", "cooler_count"]) == ["integer", 4, 4]
    assert list(read_csv_report(tmp_path, "transactions_preview")["volume_liters"]) == [
        10,
        10,
        10,
        0,
        41,
    ]
    assert list(read_csv_report(tmp_path, "outlets_preview")["outlet_id"]) == [
        "A",
        "B",
        "C",
        "C",
    ]
