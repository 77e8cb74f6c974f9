import itertools
import random
import re

import duckdb
import pytest

from tests.llm.texts import assert_same_rows, create_documents_df
from tests.support.compare import get_executed_plan
from tiletotals.llm.queries import URL_RULES, url_verdicts
from tiletotals.llm.url_filter import RULE_SCHEMA, classify_urls
from tiletotals.sql import load_job_sql

PAGE_SCHEMA = "page_id bigint, url string"


def reference_verdict(url, rules, default):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host_and_path.split("/")[0])
    path = host_and_path[len(host) :]
    matching_rules = [
        (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, default, 0, None))
    return host, path, rule, verdict


def test_classifies_edge_case_urls(spark):
    # These URLs, including the password in one of them, are synthetic test data.
    urls = [
        None,
        "",
        "example.org/es/",
        "http://",
        "http://example.org",
        "http://example.org?x=/es/",
        "HTTP://WWW.Example.ORG/es/x#y",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org/en/123",
        "http://example.org:80/es/",
        "http://me:secret@a.com/de/",
        "http://İÉ..com/de/\n?u=http://b.org/",
        "http://com/fr/",
        "http://" + "a." * 20_000 + "com/de/" + "b/" * 50_000,
    ]
    rows = [*enumerate(urls), (6, urls[6]), (6, urls[7]), (None, urls[9]), (None, None)]
    result_df = classify_urls(
        create_documents_df(spark, rows, PAGE_SCHEMA),
        create_documents_df(spark, URL_RULES, RULE_SCHEMA),
    )
    assert_same_rows(
        result_df,
        [
            (page_id, *reference_verdict(url, URL_RULES, "allow"))
            for page_id, url in rows
        ],
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_many_rules_with_ties_and_colliding_prefixes(spark, as_if_huge, prefix_bytes):
    rng = random.Random(0)
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product("abc", repeat=n)
    ]
    paths = [
        "/" + "".join(parts)
        for n in range(4)
        for parts in itertools.product("xy/", repeat=n)
    ]
    verdicts = rng.choices(["allow", "block"], k=300)
    rules = [(rng.choice(hosts), rng.choice(paths), verdict) for verdict in verdicts]
    rows = [
        (n, f"s://{rng.choice(hosts) if n % 3 else 'a.a'}{rng.choice(paths)}")
        for n in range(300)
    ]
    pages_df = create_documents_df(spark, rows, PAGE_SCHEMA)
    rules_df = create_documents_df(spark, rules, RULE_SCHEMA)
    result_df = classify_urls(pages_df, rules_df, "block", prefix_bytes)
    assert_same_rows(
        result_df,
        [(page_id, *reference_verdict(url, rules, "block")) for page_id, url in rows],
    )


def test_incomplete_rules_and_empty_tables(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("B", None, "block"),
    ]
    pages_df = create_documents_df(
        spark, [(1, "s://a/"), (2, "s://b"), (3, None)], PAGE_SCHEMA
    )
    rules_df = create_documents_df(spark, rules, RULE_SCHEMA)
    expected = [(1, None, "allow"), (2, "b", "block"), (3, None, "allow")]
    assert_same_rows(classify_urls(pages_df, rules_df).drop("host", "path"), expected)
    assert (
        classify_urls(pages_df, rules_df.limit(0)).filter("verdict = 'allow'").count()
        == 3
    )
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_report_matches_reference_sql_without_python_udfs(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/pages.parquet").create_view("pages")
    report_df = url_verdicts(spark, corpus)
    assert not re.search("Python|Arrow|NestedLoop", get_executed_plan(report_df))
    assert_same_rows(report_df, connection.sql(load_job_sql(url_verdicts)).fetchall())
