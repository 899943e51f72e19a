import json

import pytest

from flashtally.plans import articles, articles_sql
from tests.oracle import assert_matches, duck_rows

CASES = [
    (articles.word_count, articles_sql.WORD_COUNT_SQL),
    (articles.word_count_sql, articles_sql.WORD_COUNT_SQL_SQL),
    (articles.tokenize, articles_sql.TOKENIZE_SQL),
    (articles.word_count_to_cells, articles_sql.WORD_COUNT_TO_CELLS_SQL),
    (articles.document_count, articles_sql.DOCUMENT_COUNT_SQL),
    (articles.source_year_filter, articles_sql.SOURCE_YEAR_FILTER_SQL),
    (articles.document_append, articles_sql.DOCUMENT_APPEND_SQL),
    (articles.document_typed_table, articles_sql.DOCUMENT_TYPED_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_article_jobs_match_expected_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_document_scan_round_trips(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r["doc_id"]: json.loads(r["json"]) for r in articles.document_scan(spark, tables_dir).collect()}
    _, stored = duck_rows(articles_sql.SOURCE_YEAR_FILTER_SQL.split("SELECT doc_id, doc FROM docs")[0]
                          + "SELECT doc_id, doc FROM docs", tables_dir)
    assert len(got) == len(stored)
    for doc_id, doc in stored:
        assert got[doc_id] == json.loads(doc)


def test_top_words_cover_the_exact_top(spark, sf001):
    _, exact = duck_rows(articles_sql.WORD_COUNT_SQL, sf001)
    freq = {w: f[1] for w, f in exact}
    ranked = sorted(freq.values(), reverse=True)
    cut = ranked[min(100, len(ranked)) - 1]
    got = {r["word"]: r["estimate"] for r in articles.top_words_approx(spark, sf001).collect()}
    assert len(got) <= 100
    for w, f in freq.items():
        if f > 1.01 * cut:
            assert w in got
    for w, est in got.items():
        assert freq[w] >= 0.99 * cut
        assert abs(est - freq[w]) <= 0.01 * freq[w]


def test_cased_words_keep_leading_empty_word(spark):
    from pyspark.sql import functions as F

    from flashtally.operators.text import cased_words

    df = spark.createDataFrame([(" Hello, hello!",), ("café au",), ("--",), ("",)], "t string")
    rows = [r[0] for r in df.select(cased_words("t")).collect()]
    assert rows == [["", "Hello", "hello"], ["caf", "au"], [], []]
