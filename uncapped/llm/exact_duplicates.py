"""Exact deduplication using only DataFrame operations.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Documents
are first grouped by a 128-bit hash of the normalized text, which avoids shuffling the text itself. Only documents that
share a hash are then grouped by their bytes, so a hash collision cannot merge different texts. Both steps are
aggregations, so duplicates are combined map-side before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.llm.corpus import IdSet, text_or_empty
from uncapped.operators.joins import lookup_join
from uncapped.sources.scratch import materialize

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

ContentHash = Callable[[Column], Column]


def normalized_text() -> Column:
    """Return ``text`` with each run of ASCII whitespace collapsed to one space. Null becomes an empty string."""
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def hash_128(content: Column) -> Column:
    """Return a 16-byte hash. It need not be cryptographically secure, as matches are verified by comparing bytes."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    columns: Sequence[Column | str] = ("*",),
    content_hash: ContentHash = hash_128,
) -> DataFrame:
    """Return ``columns`` for every row, plus ``keep_id`` (its duplicate group's minimum id), ``group_size``, ``kept``.

    Null and empty texts are considered equal, and null ids sort last. Rows with the same id and text all count
    towards ``group_size`` and are marked identically; ``drop_exact_duplicates`` keeps only one of them.
    """
    candidate_ids = _find_duplicate_candidates(docs, content_hash)
    row = F.struct(*columns).alias("row")
    candidates = materialize(
        candidate_ids.members(docs).select(
            row, "doc_id", _normalized_bytes().alias("content")
        )
    )
    groups = candidates.groupBy("content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    marked_candidates = lookup_join(
        candidates, groups, ["content"], spread_by=["doc_id"], counted_in="group_size"
    )
    unique_docs = candidate_ids.others(docs.select(row, "doc_id")).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    marked_docs = unique_docs.unionByName(marked_candidates.drop("content"))
    dedup_columns = {name: F.col(name) for name in ("keep_id", "group_size")}
    dedup_columns["kept"] = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    result = F.col("row")
    for name, column in dedup_columns.items():
        result = result.withField(name, column)
    return marked_docs.select(result.alias("row")).select("row.*")


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = hash_128
) -> DataFrame:
    """Keep the row with the minimum id for each distinct text, unmodified. Ties are broken arbitrarily."""
    candidate_ids = _find_duplicate_candidates(docs, content_hash)
    min_id_row = F.min_by(F.struct("*"), F.struct(F.col("doc_id").isNull(), "doc_id"))
    deduplicated = (
        candidate_ids.members(docs)
        .groupBy(_normalized_bytes())
        .agg(min_id_row.alias("row"))
        .select("row.*")
    )
    return candidate_ids.others(docs).union(deduplicated)


def _normalized_bytes() -> Column:
    return normalized_text().cast("binary")


def _find_duplicate_candidates(docs: DataFrame, content_hash: ContentHash) -> IdSet:
    doc_hashes = materialize(
        docs.select("doc_id", content_hash(_normalized_bytes()).alias("hash"))
    )
    duplicate_hashes = doc_hashes.groupBy("hash").count().filter(F.col("count") > 1)
    return IdSet(
        lookup_join(
            doc_hashes,
            duplicate_hashes,
            ["hash"],
            spread_by=["doc_id"],
            counted_in="count",
        )
    )
