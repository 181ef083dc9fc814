"""Tests for URL filtering against a brute-force match of every URL with every rule."""

import re

import pytest
from pyspark.sql.functions import lit

from opsmart.llm import url_filters
from opsmart.llm.url_filters import index_rules, apply_url_rules
from tests.llm.support import collect_sorted_by_id, generate_random_texts
from tests.support.spark import to_multiset, configured, get_physical_plan

RULES_SCHEMA = "pattern string, action string"


def matches_pattern(pattern, url):
    target = url.partition("://")[2].partition("#")[0] if url else ""
    (host, path_and_query), (rule_host, rule_path) = (
        re.match(r"(?s)([^/?]*)(.*)", text).groups() for text in (target, pattern)
    )
    host_regex = "(.*[.])?" + ".*".join(
        map(re.escape, rule_host.encode().lower().decode().split("*"))
    )
    path_regex = ".*".join(map(re.escape, rule_path.removesuffix("$").split("*")))
    path_regex += r"(\?|\Z)" if rule_path.endswith("$") else ""
    return re.fullmatch(
        host_regex, host.encode().lower().decode(), re.DOTALL
    ) and re.match(path_regex, path_and_query, re.DOTALL)


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return collect_sorted_by_id(
        apply_url_rules(
            pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
        ),
        "page_id",
    )


@pytest.mark.parametrize("broadcast_bytes", [url_filters.BROADCAST_BYTES, 0])
def test_indexed_rule_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filters, "BROADCAST_BYTES", broadcast_bytes)
    parts = [
        "a",
        "b",
        "Ad",
        "1",
        "É",
        ".",
        ".",
        "/",
        "/",
        "?",
        "-",
        "(",
        "\\",
        "\n",
        "$",
    ]
    urls = [
        "http://" + suffix
        for suffix in generate_random_texts([*parts, "#", "://"], 1500, 9)
    ]
    patterns = [
        pattern
        for pattern in generate_random_texts([*parts, "*", "*"], 400, 6, seed=1)
        if len(pattern) > 2
    ]
    rules = [(pattern, ("allow", "block")[i % 2]) for i, pattern in enumerate(patterns)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows = run_url_filter(spark, urls, rules)
    for url, row in zip(urls, rows, strict=True):
        matching_rules = [
            (pattern, action)
            for pattern, action in rules
            if matches_pattern(pattern, url)
        ]
        expected = min(
            matching_rules,
            key=lambda rule: (-len(rule[0]), rule[1] != "block", rule[0]),
            default=(None, "allow"),
        )
        assert (row["rule"], row["verdict"]) == expected, url
    assert len({row["rule"] for row in rows}) > 30


def test_matches_hosts_and_paths_and_handles_malformed_urls(spark):
    rules = [
        ("org/", "allow"),
        ("Example.org/es/", "block"),
        ("x.org/a", "allow"),
        ("x.org/a", "block"),
    ]
    rules += [
        ("org/", "allow"),
        (None, "block"),
        ("org/long/path", None),
        ("org/long/path", "maybe"),
    ]
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "https://WWW.Éxample.ORG/ES/?a=/es/#b": (
            "www.Éxample.org",
            "/ES/",
            "org/",
            "allow",
        ),
        "https://a.example.org/es/1": (
            "a.example.org",
            "/es/1",
            "Example.org/es/",
            "block",
        ),
        "https://anexample.org/es/1": ("anexample.org", "/es/1", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "block"),
        "https://net/?to=http://a.org/": ("net", "/", None, "block"),
        "https://x.org/ab": ("x.org", "/ab", "x.org/a", "block"),
        "https://org/long/path"
        + "/x" * 50_000: ("org", "/long/path" + "/x" * 50_000, "org/", "allow"),
    }
    rows = run_url_filter(spark, list(cases), rules, default="block")
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("example",)] * 9 + [("org",)] * 5 + [("es",)] * 2 + [("ads",)], "token string"
    )
    token_by_pattern = {
        "example.org/es/": "es",
        "example.org/es": "org",
        "example.org": "org",
    }
    token_by_pattern |= {"*/ads/*.gif$": "gif", "*ads*": ""}
    index_df = index_rules(
        spark.createDataFrame(
            [(pattern, "block") for pattern in token_by_pattern], RULES_SCHEMA
        ),
        tokens_df,
    )
    assert to_multiset(index_df.select("pattern", "token")) == to_multiset(
        list(token_by_pattern.items())
    )


def test_preserves_rows_and_unrelated_columns(spark):
    schema = "url string, HOST string, target int, row int, `a.b` int"
    pages_df = spark.createDataFrame([("http://a.org/", "mine", 1, 2, 3)] * 2, schema)
    rules_df = spark.createDataFrame([("org/", "block")], RULES_SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df)
    assert result_df.columns == [
        "url",
        "target",
        "row",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert to_multiset(result_df) == {
        ("http://a.org/", 1, 2, 3, "a.org", "/", "org/", "block"): 2
    }
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result_df))
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert to_multiset(
        apply_url_rules(pages_df, rules_df.filter(lit(False))).select("rule", "verdict")
    ) == {(None, "allow"): 2}
