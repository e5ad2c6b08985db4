import hashlib

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    apply_random_edits,
    with_conflicting_columns,
)
from uncapped.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    sample = pd.read_parquet(f"{small_dir}/documents.parquet").merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    clean = sample.query("quality == 1 and lang == 'en' and n_chars > 2000")
    text = clean["text"].iloc[0]
    # Synthetic rows: spam, an exact duplicate, a near duplicate, and two identical rows with a very long text.
    synthetic_rows = [
        (1000, "BUY!! NOW$$ | " * 50),
        (1001, text.replace(" ", "  ")),
        (1002, apply_random_edits(text, 0, 1)),
    ]
    synthetic_rows += [(1003, "\n".join(clean["text"]) * 5)] * 2
    edge_case_rows = [
        *((doc_id, body, "en") for doc_id, body in synthetic_rows),
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        spark.read.parquet(f"{small_dir}/documents.parquet").union(
            documents(spark, edge_case_rows)
        )
    )

    results = [docs.toPandas()]
    schemas = [docs.dtypes]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
        results.append(docs.toPandas())
        schemas.append(docs.dtypes)
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        set(result["doc_id"].fillna(-1)) for result in results
    )
    assert schemas[:5] == [schemas[0]] * 5
    assert (
        {1000, 2000, 2001, 2002} <= raw - filtered
        and 1001 in filtered - exact_deduped
        and 1002 in exact_deduped - near_deduped
    )
    assert sample.query("quality == 1")["doc_id"].isin(filtered).mean() >= 0.9
    assert {-1, 1003} <= near_deduped and len(results[3]) == len(near_deduped)
    assert encoded == mixed < near_deduped and len(results[4]) > len(mixed)
    digests = [hashlib.sha256(body.encode()).hexdigest() for body in results[4]["text"]]
    assert sorted(results[5]["decoded_sha256"]) == sorted(digests)


@pytest.mark.usefixtures("no_broadcast")
def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    pd.read_parquet(f"{small_dir}/labels.parquet")[:0].to_parquet(
        tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
