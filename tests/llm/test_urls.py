"""Tests for URL classification. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from speclink.llm import queries
from speclink.llm.urls import Rule, Vocabulary, classify_urls
from tests.support import physical_plan


@pytest.fixture
def judge(spark):
    def classify(urls, *columns, **options):
        pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
        return {
            row[0]: tuple(row[1:])
            for row in classify_urls(pages_df, **options)
            .select("url", *columns)
            .collect()
        }

    return classify


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(judge):
    expected = {
        "http://example.com/XXX/1": ("block", ["xxx"], []),
        "http://example.com/?q=p%6Frn": ("block", ["porn"], []),
        "http://freecasino.example.com": ("block", [], ["casino", "free"]),
        "poker24-bonus": ("block", [], ["bonus", "poker"]),
        "http://casino.example.com/casino/casino": ("allow", [], ["casino"]),
        "http://example.com/buy-cheap": ("allow", [], ["buy", "cheap"]),
        "http://essex.example.com/milford/alphabet/freedom": ("allow", [], []),
    }
    assert judge(expected, "verdict", "strict_terms", "soft_terms") == expected


def test_term_matches_agree_with_regex_word_segmentation(judge):
    terms = ["a", "ab", "bb", "bab", "ca"]
    rng = random.Random(1)
    urls = {"".join(rng.choices("aabbc-", k=rng.randrange(12))) for _ in range(1500)}
    terms_pattern = f"(?:{'|'.join(terms)})*"
    expected = {
        url: (
            sorted(
                t
                for t in terms
                if re.search(rf"\b{terms_pattern}{t}{terms_pattern}\b", url)
            ),
        )
        for url in urls
    }
    assert judge(urls, "strict_terms", vocabulary=Vocabulary(terms, {})) == expected


def test_longest_matching_rule_takes_precedence(judge):
    expected = {
        "http://A.Example.NET/en/porn?x=/de/#y": (
            "a.example.net",
            "/en/porn",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a://example.com/de/b://c": (
            "example.com",
            "/de/b://c",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        judge(expected, "host", "path", "rule", "verdict", rules=queries.SITE_RULES)
        == expected
    )


def test_tied_rules_block_and_empty_vocabulary_allows(judge):
    rules = [Rule("block", "a.test"), Rule("allow", "a.test")]
    actual = judge(
        ["x://a.test", "x://porn.test"],
        "verdict",
        rules=rules,
        vocabulary=Vocabulary([], {}),
    )
    assert actual == {"x://a.test": ("block",), "x://porn.test": ("allow",)}


def test_matches_term_at_end_of_very_long_url(judge):
    assert list(
        judge(["http://example.com/" + "page/" * 300_000 + "warez"], "verdict").values()
    ) == [("block",)]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [("x://h/xxx", 1, 2)] * 2, "host string, address int, verdict int"
    )
    classified_df = classify_urls(pages_df, url_column="host").select(
        "host", "path", "address", "verdict"
    )
    assert classified_df.collect() == [("h", "/xxx", 1, "block")] * 2
    assert classify_urls(pages_df.limit(0), url_column="host").collect() == []


def test_query_prunes_html_column_and_avoids_shuffle(spark, larger_sample_dir):
    classified_df = queries.classify_page_urls(spark, larger_sample_dir)
    assert {row.verdict for row in classified_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
    assert "html" not in physical_plan(
        classified_df
    ) and "Exchange" not in physical_plan(classified_df)
