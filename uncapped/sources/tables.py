"""Source table names, declared schemas and Parquet reader.

The first column of each table is a unique ID. ``row_id`` and ``line_id`` follow source file order, so the first or
last row in any rule is the one with the lowest or highest ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from uncapped.sources import files
from uncapped.sources.lake import BRONZE

TRANSACTIONS = "transactions_history"
OUTLETS = "outlet_master"
COORDINATES = "outlet_coordinates"
SEASONALITY = "distributor_seasonality"
HOLIDAYS = "holiday_list"
MAP_POINTS = "map_points"
MAP_SHAPES = "map_shapes"
SCORED_PAIRS = "scored_pairs"
DELIVERY_LINES = "delivery_lines"

# The sources that arrive as CSV and pass through the bronze and silver layers.
SALES_SOURCES = (TRANSACTIONS, OUTLETS, COORDINATES, SEASONALITY, HOLIDAYS)
MAP_TABLES = (MAP_POINTS, MAP_SHAPES)

ROW_ID = "row_id"
LINEAGE_COLUMNS = ("_source_file", "_ingested_at")
MONTH_KEYS = ("cal_year", "cal_month")
OUTLET_MONTH_KEYS = ("outlet_id", *MONTH_KEYS)
DISTRIBUTOR_MONTH_KEYS = ("distributor_id", *MONTH_KEYS)
TRANSACTION_KEY = (*OUTLET_MONTH_KEYS, "distributor_id", "sku_id")
TRANSACTION_MEASURES = ("volume_liters", "total_bill_value")
OUTLET_ATTRIBUTES = ("outlet_type", "outlet_size", "cooler_count")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The business columns of a transaction, in delivery line field order.
TRANSACTION_FIELDS: dict[str, DataType] = {
    "outlet_id": _TEXT,
    "cal_year": _INT,
    "cal_month": _INT,
    "distributor_id": _TEXT,
    "sku_id": _TEXT,
    "volume_liters": _DOUBLE,
    "total_bill_value": _DOUBLE,
}
_MAP_TAG_FIELDS = dict.fromkeys(
    ("poi_name", "amenity", "highway", "shop", "tourism"), _TEXT
)
_PATHS_TYPE = ArrayType(ArrayType(_schema(lon=_DOUBLE, lat=_DOUBLE)))

SCHEMAS = {
    TRANSACTIONS: _schema(
        row_id=_LONG, **TRANSACTION_FIELDS, received_at=TimestampNTZType()
    ),
    OUTLETS: _schema(
        row_id=_LONG,
        outlet_id=_TEXT,
        outlet_type=_TEXT,
        outlet_size=_TEXT,
        cooler_count=_INT,
    ),
    COORDINATES: _schema(
        row_id=_LONG, outlet_id=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE
    ),
    SEASONALITY: _schema(
        row_id=_LONG,
        distributor_id=_TEXT,
        cal_year=_INT,
        cal_month=_INT,
        seasonality_index=_TEXT,
    ),
    HOLIDAYS: _schema(row_id=_LONG, holiday_date=_TEXT, holiday_type=_TEXT),
    MAP_POINTS: _schema(
        poi_id=_LONG, latitude=_DOUBLE, longitude=_DOUBLE, **_MAP_TAG_FIELDS
    ),
    MAP_SHAPES: _schema(
        shape_id=_LONG, is_area=BooleanType(), paths=_PATHS_TYPE, **_MAP_TAG_FIELDS
    ),
    SCORED_PAIRS: _schema(
        row_id=_LONG,
        model_name=_TEXT,
        outlet_id=_TEXT,
        cal_year=_INT,
        cal_month=_INT,
        y_true=_DOUBLE,
        y_pred=_DOUBLE,
    ),
    DELIVERY_LINES: _schema(line_id=_LONG, source_file=_TEXT, line_text=_TEXT),
}


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return ``<data_dir>/<table>.parquet``, or the table's bronze layer path if only that one exists."""
    parquet_path = f"{data_dir}/{table}.parquet"
    bronze_path = f"{data_dir}/{BRONZE}/{table}"
    return (
        bronze_path
        if not files.exists(spark, parquet_path) and files.exists(spark, bronze_path)
        else parquet_path
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema. Sales sources also keep any extra columns."""
    path, schema = resolve_table_path(spark, data_dir, table), SCHEMAS[table]
    if table in SALES_SOURCES:
        extra_fields = [
            field
            for field in spark.read.parquet(path).schema
            if field.name.lower() not in schema.names
        ]
        schema = StructType([*schema, *extra_fields])
    return spark.read.schema(schema).parquet(path)


def get_core_columns(table: str) -> list[str]:
    """Return the columns of a sales source that the analyses use."""
    return [name for name in SCHEMAS[table].names if name != "received_at"]


def get_extra_columns(df: DataFrame, table: str) -> list[str]:
    """Return the columns of a sales source DataFrame that are neither core nor lineage columns."""
    return [
        name
        for name in df.columns
        if name not in (*get_core_columns(table), *LINEAGE_COLUMNS)
    ]
