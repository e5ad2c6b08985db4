"""Read and write CSV files with headers, preserving whitespace, quotes and line breaks inside values."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from uncapped.functions.csv_fields import FIELD, QUOTED_TEXT
from uncapped.sources import files

# Holds the raw text of a record that has too few or too many fields.
CORRUPT_RECORD_COLUMN = "_unparsed"
POSITION_COLUMN = "_place"

_OPENING_QUOTE_PATTERN = rf'\A(?:{FIELD},)*+"{QUOTED_TEXT}\z'
_CLOSING_QUOTE_PATTERN = rf'\A{QUOTED_TEXT}"(?:,{FIELD})*+\z'

# RFC 4180 quoting, and no trimming of values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default for this option would drop NUL characters in quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV part file per partition, each with a header."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.csv(path, mode="overwrite")


def read_csv_inferred(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files with headers, inferring the schema from all rows."""
    file_groups = _group_files_by_read_mode(spark, paths)
    fields = []
    for candidates in zip(
        *[
            reader.csv(group_paths, inferSchema=True).schema
            for reader, group_paths in file_groups
        ]
    ):
        data_types = {field.dataType for field in candidates}
        fields.append(
            StructField(
                candidates[0].name,
                data_types.pop() if len(data_types) == 1 else StringType(),
            )
        )
    return _scan(file_groups, StructType(fields))


def read_csv_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files that share a header as string columns, adding the ``_unparsed`` corrupt record column."""
    file_groups = _group_files_by_read_mode(spark, paths)
    schemas = (reader.csv(group_paths).schema for reader, group_paths in file_groups)
    return _scan(
        file_groups, max(schemas, key=len).add(CORRUPT_RECORD_COLUMN, StringType())
    )


def with_place(scan: DataFrame) -> DataFrame:
    """Add each row's source position to a file scan as ``_place``: file path, split offset and in-split counter."""
    split_cols = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("start")
    return scan.withColumn(
        POSITION_COLUMN,
        F.struct(*split_cols, F.monotonically_increasing_id().alias("counter")),
    )


def _scan(
    file_groups: list[tuple[DataFrameReader, list[str]]], schema: StructType
) -> DataFrame:
    dfs = [
        reader.csv(
            paths, schema=schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        for reader, paths in file_groups
    ]
    return reduce(DataFrame.union, map(with_place, dfs))


def _group_files_by_read_mode(
    spark: SparkSession, paths: list[str]
) -> list[tuple[DataFrameReader, list[str]]]:
    """Group files by read mode: splittable single-line, or whole-file ``multiLine`` if a quoted value spans lines."""
    lines_df = spark.read.text(paths)
    multiline_paths = _find_multiline_files(lines_df)
    paths_by_mode = {False: paths}
    if multiline_paths:
        other_paths = {
            files.qualify_path(spark, unquote(path)) for path in lines_df.inputFiles()
        } - multiline_paths
        paths_by_mode = {
            False: _escape_glob_paths(other_paths),
            True: _escape_glob_paths(multiline_paths),
        }
    return [
        (
            spark.read.options(
                **_CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False
            ),
            group_paths,
        )
        for is_multiline, group_paths in paths_by_mode.items()
        if group_paths
    ]


def _find_multiline_files(lines_df: DataFrame) -> set[str]:
    """Return the files in which a quoted value opens on one line and is properly closed on a later one.

    Both lines have an odd number of quotes, so only such lines are checked. In other files, an unclosed quote corrupts
    only its own line. In a multiline file it could consume the following rows, so it raises ``ValueError``.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    unbalanced_df = with_place(lines_df.filter(quote_count % 2 == 1)).select(
        f"{POSITION_COLUMN}.*",
        line.rlike(_OPENING_QUOTE_PATTERN).alias("opens"),
        line.rlike(_CLOSING_QUOTE_PATTERN).alias("closes"),
    )
    window = Window.partitionBy("file").orderBy("start", "counter")
    alternates = F.when(F.row_number().over(window) % 2 == 1, F.col("opens")).otherwise(
        F.col("closes")
    )
    flagged_df = unbalanced_df.withColumns(
        {
            "is_in_turn": alternates,
            "spans": F.lag("opens").over(window) & F.col("closes"),
        }
    )
    is_valid = F.bool_and("is_in_turn") & (F.count("*") % 2 == 0)
    file_flags_df = flagged_df.groupBy("file").agg(
        is_valid.alias("is_sound"), F.bool_or("spans").alias("spans")
    )
    validity_by_path = {
        row.file: row.is_sound for row in file_flags_df.filter("spans").collect()
    }
    if malformed := sorted(
        path for path in validity_by_path if not validity_by_path[path]
    ):
        raise ValueError(
            f"{malformed} have an unclosed quote beside values that span lines, so their rows are unclear."
        )
    return {
        files.qualify_path(lines_df.sparkSession, unquote(path))
        for path in validity_by_path
    }


def _escape_glob_paths(paths: set[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in sorted(paths)]


def find_sources(
    spark: SparkSession, input_dir: str, known_tables: Sequence[str]
) -> dict[str, list[str]]:
    """Return the CSV files and directories in ``input_dir``, grouped by table name.

    ``outlet_master.csv`` and ``outlet_master_2025.csv`` both map to the known table ``outlet_master``. Any other
    source maps to a table named after its file.
    """
    sources = defaultdict(list)
    for entry in files.list_folder(spark, input_dir):
        stem, _, extension = entry.name.partition(".")
        is_csv = extension.lower().split(".")[0] == "csv" or (
            entry.is_folder and not extension
        )
        if is_csv and stem and not stem.startswith("_"):
            table = next(
                (name for name in known_tables if f"{stem}_".startswith(f"{name}_")),
                stem,
            )
            sources[table].append(entry.path)
    return dict(sources)
