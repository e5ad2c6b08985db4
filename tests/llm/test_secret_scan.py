"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from uncapped.llm import queries
from uncapped.llm.secret_scan import find_secrets

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def made_up(seed: int) -> str:
    return hashlib.sha1(str(seed).encode()).hexdigest()


def brute_force_secret_spans(text: str) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "Secret",
        "API_key",
        "ſecret",
        "=",
        "=",
        " : ",
        '"',
        " ",
        "\n",
    ]
    fragments += ["AKIA", "ABCDEF7", "abcdef01", "🙂"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token=secret: abcdefghijklmnop"]
    texts.append(
        " ".join([generate_random_text(0, 100_000), *map(made_up, range(5000))])
    )
    report_df = queries.secret_spans(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
    for row, text in zip(report_df.orderBy("doc_id").collect(), texts, strict=True):
        expected_spans = brute_force_secret_spans(text or "")
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in expected_spans)
            for kind in REFERENCE_RULES
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == expected_spans


def test_assignment_span_includes_key_name_and_reports_value_offset(spark):
    result_df = find_secrets(
        documents(spark, [(1, "🙂 Token = '0123456789abcdef' password=short")])
    )
    spans = [
        (secret.kind, secret.start, secret.value_start, secret.end)
        for secret in result_df.first().secrets
    ]
    assert spans == [("assign", 2, 11, 27), ("hex", 11, 11, 27)]


def test_owner_count_distinguishes_copied_examples_from_live_credentials(
    spark, no_broadcast
):
    opaque_token = "Zq8Lw3Xn7Rt2Vy6Kp9Hs4Gm"
    copied_opaque_token = "Jd5Ns8Qw1Zx4Cv7Bm2Lk9Tp"
    rows = [
        (n, f"{made_up(0)} {copied_opaque_token}", None, f"owner{n % 7}")
        for n in range(100, 3100)
    ]
    rows += [
        (1, made_up(1), None, "a"),
        (2, made_up(1), None, "a"),
        (2, made_up(1), None, "a"),
    ]
    rows += [
        (3, made_up(2), None, "a"),
        (None, made_up(2), None, None),
        (4, "password = changeme_changeme1"),
    ]
    rows += [(5, f"see {opaque_token}", None, "b"), (6, None)]
    result_df = find_secrets(with_conflicting_columns(documents(spark, rows))).filter(
        "doc_id IS NULL OR doc_id <= 100"
    )
    fields = [
        f"secrets.{name}" for name in ("kind", "n_repositories", "n_owners", "verdict")
    ]
    assert collect_sorted_rows(result_df.select("doc_id", *fields)) == [
        (None, ["hex"], [2], [2], ["shared"]),
        *[(doc_id, ["hex"], [2], [1], ["live"]) for doc_id in (1, 2, 2)],
        (3, ["hex"], [2], [2], ["shared"]),
        (4, ["assign"], [1], [1], ["placeholder"]),
        (5, ["opaque"], [1], [1], ["live"]),
        (6, [], [], [], []),
        (100, ["hex"], [3000], [7], ["example"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
