import pandas as pd
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus, run_reference_sql
from tests.support import assert_same_rows
from uncapped.llm import queries


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    texts = [
        *pd.read_parquet(f"{small_dir}/documents.parquet")["text"],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), list(enumerate(texts, -70)))


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.near_duplicates, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir), run_reference_sql(query.__name__, corpus_dir)
    )
