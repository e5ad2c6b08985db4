"""Turn raw documents into shuffled training tokens: quality filter, exact and near dedup, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Handling of null, empty, long and duplicate rows is documented on each stage's operator
in ``uncapped.llm``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from uncapped.llm.corpus import read_corpus_table
from uncapped.llm.exact_duplicates import drop_exact_duplicates
from uncapped.llm.mixing import mix_sources
from uncapped.llm.near_duplicates import drop_near_duplicates
from uncapped.llm.quality import LOW_MEMORY_SPARK_CONF, drop_low_quality
from uncapped.llm.queries import filter_trusted_documents, with_tokens_and_checksums
from uncapped.session import configured
from uncapped.sources.scratch import materialize_step


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are outliers relative to those marked high quality in ``labels``.

    Other documents that cannot be scored are kept.
    """
    return drop_low_quality(docs, filter_trusted_documents(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (similarity >= 0.8). Rows with no words or a null ID are kept."""
    with configured(spark, LOW_MEMORY_SPARK_CONF):
        return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Oversampled rows keep their original ID.
    """
    return mix_sources(docs, annotate=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with byte-level token IDs and verification checksums. Null or empty text yields no tokens."""
    return with_tokens_and_checksums(docs).drop("text")


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
