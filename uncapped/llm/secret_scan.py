"""Detect credentials and distinguish live ones from copied examples, using only DataFrame operations.

Regex rules extract candidates, and the distinct repositories and owners of each candidate's hash are counted across
the corpus. A value with many owners comes from documentation or a template; a high-entropy value with a single owner
is likely to be live. Texts are scanned once, and no secret is stored or shuffled in plaintext.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncapped.llm.corpus import select_texts
from uncapped.operators.joins import lookup_join
from uncapped.sources.scratch import materialize

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret.

    The span is the full match, and the value is capture group ``group``, which must end where the match ends. Matches
    are leftmost and non-overlapping; values shorter than ``min_length`` are filtered out after matching. Set
    ``only_if_live`` for a loose pattern that gives too many false positives on its own.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    only_if_live: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
RULES = (
    *BASE_RULES,
    SecretRule("opaque", r"[A-Za-z0-9+/_-]{20,}", 20, only_if_live=True),
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|your_|xxxx"
_MIN_ENTROPY_BITS = 3.0


def find_secrets(
    docs: DataFrame,
    repository_col: Column | str = "doc_id",
    owner_col: Column | str = "source",
    rules: Sequence[SecretRule] = RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array for every row, with secrets sorted by start offset, then rule order.

    Each secret has a ``kind``, the ``start`` and ``end`` of the full match (zero-based code points, end exclusive), and
    ``value_start``, the offset of the value after any prefix such as ``password =``. The ``secret_hash``,
    ``n_repositories``, ``n_owners`` and ``verdict`` fields depend only on the value. The verdict is ``example`` if the
    value has at least ``min_example_owners`` owners, or multiple owners and at least ``min_example_repositories``
    repositories; otherwise ``placeholder`` if it does not look random; otherwise ``live`` for one owner and ``shared``
    for more. A match from a loose rule is reported only if it is live and not contained in a strict rule's secret.

    Null and empty texts have no secrets. Null counts as a distinct owner, repository or id. Duplicate rows each get a
    result and do not inflate the counts. Other columns are dropped.
    """
    matches_df = materialize(_extract_matches(docs, repository_col, owner_col, rules))
    match_window = Window.partitionBy("row", "rule").orderBy("position")
    offsets_df = matches_df.filter(F.col("rule").isNotNull()).withColumn(
        "end", F.sum("advance").over(match_window)
    )
    start_cols = {
        "start": F.col("end") - F.col("match_length"),
        "value_start": F.col("end") - F.col("length"),
    }
    candidates_df = offsets_df.filter("is_candidate").withColumns(start_cols)

    counts_df = _count_owners_and_repositories(matches_df.filter("is_candidate"))
    joined_df = lookup_join(
        candidates_df,
        counts_df,
        ["secret_hash"],
        spread_by=["row", "position"],
        counted_in="n_found",
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= min_example_owners)
            | ((n_owners > 1) & (n_repositories >= min_example_repositories)),
            EXAMPLE,
        )
        .when(~F.col("looks_random"), PLACEHOLDER)
        .when(n_owners == 1, LIVE)
        .otherwise(SHARED)
    )
    is_strict = ~F.col("only_if_live")
    max_strict_end = F.max(F.when(is_strict, F.col("end")).otherwise(0)).over(
        Window.partitionBy("row").orderBy("start")
    )
    classified_df = joined_df.withColumns(
        {"verdict": verdict, "is_new": F.col("end") > max_strict_end}
    )
    reported_df = classified_df.filter(
        is_strict | ((F.col("verdict") == LIVE) & F.col("is_new"))
    )

    span_cols = ("kind", "start", "end", "value_start")
    secret = F.struct(
        *span_cols, "secret_hash", "n_repositories", "n_owners", "verdict"
    ).alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", "rule", secret)))[
        "secret"
    ]
    secrets_df = reported_df.groupBy("row").agg(sorted_secrets.alias("secrets"))
    all_rows_df = matches_df.filter(F.coalesce("position", F.lit(0)) == 0).select(
        "row", "doc_id"
    )
    return all_rows_df.join(secrets_df, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _extract_matches(
    docs: DataFrame,
    repository_col: Column | str,
    owner_col: Column | str,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Return one row per match, or one row with null match fields for a document without matches.

    The ``row`` id is stable only once the result is materialized.
    """
    texts_df = select_texts(
        docs,
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(repository_col).alias("repository"),
        F.xxhash64(owner_col).alias("owner"),
    )
    matches = F.concat(
        *(
            _extract_rule_matches(F.col("text"), rule, rule_index)
            for rule_index, rule in enumerate(rules)
        )
    )
    id_cols = ["row", "doc_id", "repository", "owner"]
    exploded_df = texts_df.select(
        *id_cols, F.posexplode_outer(matches).alias("position", "match")
    )
    value = F.col("value")
    derived_cols = {
        "length": F.length(value),
        "secret_hash": F.sha2(value, 256),
        "looks_random": _looks_random(value),
    }
    return (
        exploded_df.select(*id_cols, "position", "match.*")
        .withColumns(derived_cols)
        .drop("value")
    )


def _extract_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return an array of the rule's matches. ``advance`` is the distance from the previous match's end to this one's."""
    full_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("matched")
    values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("value")
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"), full_matches, values
    )

    def to_match_struct(segment: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.only_if_live).alias("only_if_live"),
            (F.length(segment["value"]) >= rule.min_length).alias("is_candidate"),
            (F.length(segment["gap"]) + F.length(segment["matched"])).alias("advance"),
            F.length(segment["matched"]).alias("match_length"),
            segment["value"].alias("value"),
        )

    match_structs = F.transform(
        F.filter(segments, lambda segment: segment["matched"].isNotNull()),
        to_match_struct,
    )
    return F.when(text.rlike(rule.pattern), match_structs).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= _MIN_ENTROPY_BITS)
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count matches, repositories and owners per hash, aggregating in stages to avoid skew from widely copied values."""
    by_repository_df = candidates_df.groupBy("secret_hash", "owner", "repository").agg(
        F.count("*").alias("n_found")
    )
    n_found = F.sum("n_found").alias("n_found")
    by_owner_df = by_repository_df.groupBy("secret_hash", "owner").agg(
        n_found, F.count("*").alias("n_repositories")
    )
    return by_owner_df.groupBy("secret_hash").agg(
        n_found,
        F.sum("n_repositories").alias("n_repositories"),
        F.count("*").alias("n_owners"),
    )
