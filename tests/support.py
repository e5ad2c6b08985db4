"""Helpers for building inputs and comparing results."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from uncapped.plans import sql
from uncapped.sources.tables import SCHEMAS


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def create_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_source_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with a source table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(create_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every source table as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        if (documents_path := Path(data_dir) / "documents.parquet").exists():
            connection.execute(
                f"CREATE VIEW documents AS SELECT * FROM '{documents_path}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(
        sql.build_statement(name, sql.load_definitions()), data_dir
    ).to_pandas()


def _to_pandas(rows: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas() if isinstance(rows, DataFrame) else rows


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    actual, expected = _to_pandas(actual), _to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(sort_columns).reset_index(drop=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-7
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("partition"))
        .toPandas()["partition"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def read_csv_report(root: Path | str, name: str) -> pd.DataFrame:
    part_files = sorted((Path(root) / "reports" / name).glob("*.csv"))
    return pd.concat(
        [pd.read_csv(path, float_precision="round_trip") for path in part_files],
        ignore_index=True,
    )


def read_json_report(root: Path | str, name: str) -> list[dict]:
    part_files = (Path(root) / "reports" / name).glob("*.json")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_ids = [
        stage_id
        for stage_id in stage_ids
        if (stage := tracker.getStageInfo(stage_id)) and stage.numCompletedTasks
    ]
    assert executed_ids
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, executed_ids))
