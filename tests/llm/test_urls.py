"""Tests for URL rules against a brute-force reference, and for filter cascade exactness."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows
from tidepress.llm.cascade import build_cascade, is_listed
from tidepress.llm.duckdb_sql import URL_VERDICTS
from tidepress.llm.queries import URL_RULES, url_verdicts
from tidepress.llm.urls import apply_url_rules
from tidepress.session import create_local_df

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://Example.ORG",
    "http://example.org?x=/es/",
    "a://b://example.org/es/",
    "http://notexample.org/es/x",
    "http://example.org:80/es/",
    "http://É.com/de/#é",
    "http://.org/\n",
    "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
]


def reference_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def run_url_rules(spark, urls, rules, **options):
    pages_df = create_local_df(
        spark, "url string", [(url,) for url in urls]
    ).repartition(3)
    rules_df = create_local_df(spark, "verdict string, host string, path string", rules)
    return apply_url_rules(with_conflicting_columns(pages_df), rules_df, **options)


def test_url_verdicts_matches_sql_without_join_or_shuffle(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, URL_VERDICTS)
    assert not re.search("Join|Exchange", get_physical_plan(verdicts_df))


def test_verdicts_match_brute_force_reference(spark, any_size):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(1, 4)))
        return host, "/".join(["", *rng.choices(["x", "xy", ""], k=rng.randrange(4))])

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(120)
    ] + list(URL_RULES)
    urls = [
        "http://" + "".join(random_host_and_path()) for _ in range(600)
    ] + EDGE_CASE_URLS * 2
    result_df = run_url_rules(
        spark, urls, [*rules, (None, "a", ""), ("block", None, "/"), ("block", "", "")]
    )
    actual = rows(result_df["url", "host", "path", "rule", "verdict"])
    assert_same_rows(actual, [reference_verdict(url, rules) for url in urls])
    assert_conflicting_columns_preserved(result_df, replaced=["host"])


def test_handles_empty_rules_or_pages(spark):
    no_rules_df = run_url_rules(spark, ["http://a.org/"], [], default="block")
    assert rows(no_rules_df["rule", "verdict"]) == [(None, "block")]
    assert rows(run_url_rules(spark, [], URL_RULES)) == []


def test_later_cascade_levels_remove_false_positives(spark):
    keys_df = spark.range(1_000_000).select(
        F.col("id").alias("high"), F.xxhash64("id").alias("low")
    )
    cascade = build_cascade(keys_df.filter("high % 50 = 0"), keys_df)
    high, low = (column.to_numpy() for column in keys_df.toArrow())
    assert np.array_equal(is_listed(cascade, high, low), high % 50 == 0)
    assert len(cascade) >= 3 and is_listed(cascade[:1], high, low).sum() > 20_000
    assert sum(level.nbytes for level in cascade) < 3 * 20_000
