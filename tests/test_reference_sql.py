"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pytest
from riverbed.plans import greeting, iplog, records, wordcount

CASES = [
    ("word_count", wordcount.word_count, wordcount.WORD_COUNT_SQL),
    ("tokenize_words", wordcount.tokenize_words, wordcount.TOKENIZE_WORDS_SQL),
    ("top_words", wordcount.top_words, wordcount.TOP_WORDS_SQL),
    ("greet_customers", greeting.greet_customers, greeting.GREET_CUSTOMERS_SQL),
    ("ip_filter_events", iplog.ip_filter_events, iplog.IP_FILTER_EVENTS_SQL),
    ("blocklist_hits_by_prefix", iplog.blocklist_hits_by_prefix, iplog.BLOCKLIST_HITS_BY_PREFIX_SQL),
    ("topic_audit_job", records.topic_audit_job, records.TOPIC_AUDIT_SQL),
    ("producer_retries", records.producer_retries, records.PRODUCER_RETRIES_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for path in glob.glob(f"{tables}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, tables, duck, name, query, sql):
    got = Counter(tuple(_norm(x) for x in r) for r in query(spark, tables).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall())
    assert got == want
