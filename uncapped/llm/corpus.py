"""Helpers for reading a corpus and filtering documents without shuffling their text."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.operators.joins import fits_broadcast_threshold, lookup_join
from uncapped.sources.scratch import materialize

# Sentinel bitmap slot for null ids. No right-shifted id can equal this value.
_NULL_SLOT = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in (0, 1) that depends only on the seeds, so it is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def bounded_sample(rows: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``key_col``. A pre-filter keeps the sort input close to ``limit`` rows."""
    fraction = 1.25 * limit / max(rows.count(), 1)
    return (
        rows.filter(deterministic_uniform(key_col) < fraction)
        .orderBy(deterministic_uniform(key_col), key_col)
        .limit(limit)
    )


class IdSet:
    """A set of ``doc_id`` values, including null, stored as a bitmap with 64 consecutive ids per row.

    Dense ids take up to 64 times less space than a list, so much larger sets fit under the broadcast threshold and can
    filter a corpus during the scan. Above the threshold, filtering falls back to a shuffle join with the bitmap.
    """

    def __init__(self, rows: DataFrame):
        self.bitmap = materialize(
            self._placed(rows).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
        )

    def members(self, docs: DataFrame) -> DataFrame:
        """Return the documents whose id is in the set (semi join), preserving all columns."""
        return self._flagged(docs, "inner").filter("is_member").select("row.*")

    def reusable_members(self, docs: DataFrame) -> DataFrame:
        """Like ``members``, but materialize the result if it needs a shuffle, so reusing it does not shuffle again."""
        return (
            self.members(docs)
            if fits_broadcast_threshold(self.bitmap)
            else materialize(self.members(docs))
        )

    def others(self, docs: DataFrame) -> DataFrame:
        """Return the documents whose id is not in the set (anti join), preserving all columns."""
        return self._flagged(docs, "left").filter(~F.col("is_member")).select("row.*")

    def _flagged(self, docs: DataFrame, how: str) -> DataFrame:
        joined = lookup_join(
            self._placed(docs), self.bitmap, ["slot"], how, spread_by=["row"]
        )
        return joined.withColumn(
            "is_member", F.coalesce("bits", F.lit(0)).bitwiseAND(F.col("bit")) != 0
        )

    @staticmethod
    def _placed(rows: DataFrame) -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        bit_position = F.coalesce(doc_id, F.lit(0)).bitwiseAND(63).cast("int")
        return rows.select(
            F.struct("*").alias("row"),
            F.coalesce(F.shiftright(doc_id, 6), F.lit(_NULL_SLOT)).alias("slot"),
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position).alias(
                "bit"
            ),
        )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join documents with materialized annotations for some of them. ``keys`` must include ``doc_id``.

    If the annotated ids fit under the broadcast threshold, only the annotated documents are shuffled.
    """
    annotated_ids = IdSet(annotations)
    if not fits_broadcast_threshold(annotated_ids.bitmap):
        return docs.join(annotations, list(keys), how)
    joined = annotated_ids.members(docs).join(annotations, list(keys), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(annotated_ids.others(docs), allowMissingColumns=True)
    )
