"""Queries that run each operator with its production settings on the tables in a corpus directory.

The results are reports that can be compared across runs: they contain digests instead of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncapped.llm.byte_pairs import encode_and_decode
from uncapped.llm.corpus import IdSet, read_corpus_table, get_tokenizer_path
from uncapped.llm.exact_duplicates import mark_exact_duplicates, normalized_text
from uncapped.llm.mixing import mix_sources
from uncapped.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from uncapped.llm.neighbours import find_nearest_neighbours
from uncapped.llm.quality import evaluate_quality
from uncapped.llm.repeated_passages import remove_repeated_passages
from uncapped.llm.secret_scan import BASE_RULES, EXAMPLE, LIVE, find_secrets
from uncapped.llm.token_files import read_token_files, write_token_files
from uncapped.llm.toxicity import train_chain
from uncapped.sources.scratch import scratch_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilaritySettings(threshold=0.85)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalized text."""
    digest = F.sha2(normalized_text(), 256).alias("text_sha256")
    marked = mark_exact_duplicates(_read_documents(spark, data_dir), ["doc_id", digest])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and token id CRC-32."""
    with scratch_folder(spark) as folder:
        write_token_files(
            _read_documents(spark, data_dir),
            folder,
            get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
            EOS_TOKEN_ID,
        )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, using models trained on documents labelled high quality."""
    docs = _read_documents(spark, data_dir)
    return evaluate_quality(docs, filter_trusted_documents(docs, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its character count."""
    return mix_sources(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, spans, and how many look live or are copied examples."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
        F.array_join("secrets.verdict", ",").alias("verdicts"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; report word counts and the remaining text's SHA-256."""
    digest = F.sha2(F.trim(normalized_text()), 256).alias("kept_sha256")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that first predicts spam (the low-quality label)."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    scores = train_chain(docs, labels, ["spam", "toxic"]).classify(docs)
    return scores.select("doc_id", "toxic_probability", "is_toxic", "spam_probability")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 of its token ids and decoded bytes."""
    tokenized = with_tokens_and_checksums(
        _read_documents(spark, data_dir), tokenizer_dir
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents marked as high quality in the ``labels`` table under ``data_dir``."""
    trusted_labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return IdSet(trusted_labels).reusable_members(docs)


def with_tokens_and_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add byte-level BPE ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded bytes."""
    ranks_file = get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    validation_columns = {
        "n_tokens": (F.length("token_ids") / 4).cast("long"),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode_and_decode(docs, ranks_file)
        .withColumns(validation_columns)
        .drop("decoded")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
