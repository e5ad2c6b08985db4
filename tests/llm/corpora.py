"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.llm import sql

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row slot bit bits hash content count node bucket key version start size rate half shard label fold terms "
    "features position rule owner identity run kept keep_id token_ids copy_number partition score a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    " one\x0b\x0c",
    "École école",
    "a b c\x85d\x1ce \x01 f\x00g",
    "it's 12,345 we'll 'tis  two   spaces \n\n next\r\n",
    "é ́x ΟΔΟΣ 日本語のテキスト 🙂🙂 <|endoftext|> x<|startoftext|>",
]


def generate_random_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text, lang, source, n_chars)`` tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return (
            connection.sql(sql.get_statement(query_name)).to_arrow_table().to_pandas()
        )
