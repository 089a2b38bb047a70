"""Test URL filter verdicts against brute-force matching of every rule on every URL. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache

import pyarrow as pa
import pytest

from tests.llm.support import (
    write_data_dir,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tremorgrid.llm.queries import url_filter
from tremorgrid.llm.url_filter import (
    classify_urls,
    filter_allowed_pages,
    build_rule_index,
)
from tremorgrid.llm.url_rules import compile_pattern_rules, compile_site_rules
from tremorgrid.operators import joins


def make_pages_table(urls: list) -> pa.Table:
    rows = [
        url if isinstance(url, tuple) else (page_id, url)
        for page_id, url in enumerate(urls)
    ]
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def pages(spark, urls: list):
    return with_conflicting_columns(spark.createDataFrame(make_pages_table(urls)))


def make_pattern_rules(spark, verdicts: dict):
    rows = [(pattern, verdict, "test") for pattern, verdict in verdicts.items()]
    return compile_pattern_rules(
        spark.createDataFrame(
            rows * 2, "pattern string, verdict string, category string"
        )
    )


def matches_pattern(pattern: str, address: str) -> bool:
    """Match character by character, without tokenizing the pattern or compiling it to a regex."""
    text = address.lower()
    body = re.sub(r"^\|\|?|\|$", "", pattern.lower())

    @cache
    def matches_from(pattern_pos: int, text_pos: int) -> bool:
        if pattern_pos == len(body):
            return text_pos == len(text) or not pattern.endswith("|")
        if body[pattern_pos] == "*":
            return any(
                matches_from(pattern_pos + 1, next_pos)
                for next_pos in range(text_pos, len(text) + 1)
            )
        if text_pos == len(text):
            return body[pattern_pos] == "^" and matches_from(pattern_pos + 1, text_pos)
        is_separator = not text[text_pos].isalnum() and text[text_pos] not in "_.%-"
        return (
            is_separator
            if body[pattern_pos] == "^"
            else body[pattern_pos] == text[text_pos]
        ) and matches_from(pattern_pos + 1, text_pos + 1)

    host_label_starts = [
        0,
        *(
            pos + 1
            for pos, char in enumerate(re.match("[^/?]*", text)[0])
            if char == "."
        ),
    ]
    starts = (
        host_label_starts
        if pattern.startswith("||")
        else [0] if pattern.startswith("|") else range(len(text) + 1)
    )
    return any(matches_from(0, start) for start in starts)


def test_production_rules_match_expected_verdicts_and_reference_sql(spark, tmp_path):
    long_path = "/" + "a/" * 50_000
    cases = {
        "HTTP://Blog.Example.NET/en/login?x#y": (
            "blog.example.net",
            "/en/login",
            "example.net/en/",
            "allow",
            None,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block", None),
        "ftp://net/": ("net", "/", "net/", "block", None),
        "http://example.net?q=/en/": ("example.net", "", None, "allow", None),
        "http://example.net:80/": ("example.net:80", "/", None, "allow", None),
        "http://example.com/de": ("example.com", "/de", None, "allow", None),
        "http://a.test/x.example.com/de/": (
            "a.test",
            "/x.example.com/de/",
            None,
            "allow",
            None,
        ),
        "?u=x://É.ORG/fr/\n://b.net/": (
            "É.org",
            "/fr/\n://b.net/",
            "org/fr/",
            "allow",
            None,
        ),
        "https://a.test/Login?next=1": ("a.test", "/Login", None, "block", "/login^"),
        "https://a.test/logins#/login": ("a.test", "/logins", None, "allow", None),
        "https://a.test/docs/v2/login": (
            "a.test",
            "/docs/v2/login",
            None,
            "allow",
            "/docs/*/login^",
        ),
        f"https://a.test{long_path}b.exe": (
            "a.test",
            f"{long_path}b.exe",
            None,
            "block",
            "/*.exe|",
        ),
        **dict.fromkeys(
            [None, "", "example.net/", "://"], ("", "", None, "allow", None)
        ),
    }
    table = make_pages_table([*cases, (None, "ftp://net/"), (3, "ftp://net/")])
    actual = url_filter(spark, write_data_dir(tmp_path, [], pages=table)).toArrow()
    assert_same_rows(
        actual.drop("category"),
        [(page_id, *cases[url]) for page_id, url in collect_rows(table)],
    )
    site_columns = ["page_id", "host", "path", "rule"]
    assert_same_rows(
        actual.select(site_columns),
        run_reference_sql("site_verdicts", [], pages=table).select(site_columns),
    )


@pytest.mark.parametrize("broadcast_entries", [2_000_000, 0])
def test_random_rules_match_brute_force(cluster, monkeypatch, broadcast_entries):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    rng = random.Random(broadcast_entries)
    words = ["a", "ab", "B", "c7", "é"]

    def make_random_text(symbols: str, length: int) -> str:
        return "".join(rng.choices([*words, *symbols], k=length))

    addresses = [
        make_random_text("..", 4).lower()
        + "/"
        + make_random_text("//.-?=\\(+", rng.randint(0, 9))
        for _ in range(400)
    ]
    start_anchors = rng.choices(["", "", "|", "||"], k=500)
    patterns = (
        anchor + make_random_text("//.?\\(**^^", 5) + rng.choice(["", "|"])
        for anchor in start_anchors
    )
    verdicts = {
        pattern: rng.choice(["allow", "block"])
        for pattern in patterns
        if pattern.count("*") < 3
    }
    expected = []
    for page_id, address in enumerate(addresses):
        matching_rules = [
            (len(pattern), verdict, pattern)
            for pattern, verdict in verdicts.items()
            if matches_pattern(pattern, address)
        ]
        expected.append((page_id, *max(matching_rules, default=(0, "allow", None))[1:]))
    actual = classify_urls(
        pages(cluster, [f"http://{address}" for address in addresses]),
        make_pattern_rules(cluster, verdicts),
    )
    assert_same_rows(actual.select("page_id", "verdict", "rule"), expected)
    assert len({rule for *_, rule in expected}) > 40


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    urls = [f"http://hot.test/news/{number}" for number in range(30)] + [
        "http://hot.test/shop/x",
        "http://cold.test/",
    ]
    patterns = [
        "||hot.test/shop/",
        "||hot.test/shop",
        "||cold.test/news/",
        "/ne*ws",
        "||absent.test^",
        "",
        None,
    ]
    index = build_rule_index(
        make_pattern_rules(spark, dict.fromkeys(patterns, "block")), pages(spark, urls)
    )
    assert_same_rows(
        index.rows.select("rule.name", "token"),
        list(zip(patterns, ["shop", "hot", "cold", ""])),
    )


@pytest.mark.parametrize(
    ("default", "kept"), [("allow", [1, 3, 4, 5]), ("block", [1, 5])]
)
def test_filter_returns_allowed_rows_unchanged(spark, default, kept):
    sites = [("A.test", None, "block"), ("a.test", "/*", "allow"), (None, "/", "block")]
    rules = compile_site_rules(
        spark.createDataFrame(sites, "host string, path string, verdict string")
    )
    pages_df = pages(
        spark,
        [
            "x://a.test",
            "x://a.test/*1",
            "x://a.test/1",
            "x://a.tests/",
            None,
            (1, "x://a.test/*1"),
        ],
    )
    assert_same_rows(
        filter_allowed_pages(pages_df, rules, default),
        [collect_rows(pages_df)[i] for i in kept],
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    assert classify_urls(
        pages(spark, []), make_pattern_rules(spark, {"/a^": "block"})
    ).isEmpty()
    assert (
        classify_urls(pages(spark, ["x://a/b"]), make_pattern_rules(spark, {}))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(Exception, match="has no verdict"):
        classify_urls(pages(spark, []), make_pattern_rules(spark, {"/a^": "deny"}))
