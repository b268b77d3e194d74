"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from contextlib import nullcontext
from itertools import combinations

import pytest

from fadeline.llm.url_filter import filter_urls, mine_rules, site_rules
from tests.llm.support import (
    simulate_large_input,
    assert_extra_columns_preserved,
    collect_row_counts,
    get_executed_plan,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "url string, verdict string"
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("allow", "Bets.test", "/free/ok"),
    ("allow", "tie.test", ""),
    ("block", "tie.test", ""),
    ("block", None, "/"),
]


def tokenize_url(url):
    host, path = re.fullmatch(r"https://([^/]*)(.*)", url).groups()
    parts = (("host", host), ("path", path))
    return sorted(
        {
            f"{name}:{word}"
            for name, part in parts
            for word in re.findall("[a-z]+", part)
        }
    )


@pytest.fixture(scope="module")
def examples():
    rng, rows = random.Random(10), []
    for page_id in range(600):
        host = rng.choice(["bets", "news", "shop"])
        path = rng.choice(["free", "help", "team"])
        is_blocked = ((host, path) == ("bets", "free")) != (rng.random() < 0.03)
        rows.append(
            (
                f"https://{host}.test/{path}/{page_id}",
                "block" if is_blocked else "allow",
            )
        )
    return rows


@pytest.fixture(scope="module")
def rules(spark, examples):
    invalid_examples = [
        ("https://bets.test/free", None),
        ("https://bets.test/free", "unsure"),
    ]
    return mine_rules(
        spark.createDataFrame(examples + invalid_examples, EXAMPLE_SCHEMA), 0.05, 0.8
    )


def test_mined_rules_match_brute_force(examples, rules):
    counts = Counter(
        (itemset, label)
        for url, verdict in examples
        for size in (1, 2, 3)
        for itemset in combinations(tokenize_url(url), size)
        for label in (verdict, None)
    )
    confident_rules = {
        (tokens, verdict): n / counts[tokens, None]
        for (tokens, verdict), n in counts.items()
        if verdict and n >= 30 and n / counts[tokens, None] >= 0.8
    }
    expected = {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in confident_rules.items()
        if all(
            confidence > confident_rules.get((t, verdict), 0)
            for t in combinations(tokens, len(tokens) - 1)
        )
    }
    assert {
        (tuple(r.tokens), r.verdict): r.confidence for r in rules.collect()
    } == expected
    assert [tokens for tokens, v in expected if v == "block"] == [
        ("host:bets", "path:free")
    ]


@pytest.mark.parametrize("large", [False, True])
def test_site_rules_take_precedence_over_mined_rules(spark, rules, large):
    long_path = "/" + "/".join(f"p{n}" for n in range(20_000)) + "/free"
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://net/a://b\nc", "net", "/a://b\nc", "net/", "block"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        ("http://tie.test", "tie.test", "", "tie.test", "block"),
        (
            "http://bets.test/free/ok",
            "bets.test",
            "/free/ok",
            "bets.test/free/ok",
            "allow",
        ),
        *[
            (
                "http://top-bets.example/7/FREE",
                "top-bets.example",
                "/7/FREE",
                None,
                "block",
            )
        ]
        * 200,
        (f"http://bets.example{long_path}", "bets.example", long_path, None, "block"),
        ("http://free.example/bets", "free.example", "/bets", None, "allow"),
        ("bets.net/free", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    with simulate_large_input(spark) if large else nullcontext():
        rows = [(n % 50 or None, case[0]) for n, case in enumerate(cases)]
        pages_df = with_conflicting_columns(
            spark.createDataFrame(rows, "page_id long, url string")
        )
        result = filter_urls(pages_df, site_rules(spark, SITE_RULES), rules)
        assert collect_row_counts(
            result, "url", "host", "path", "rule", "verdict"
        ) == Counter(cases)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert_extra_columns_preserved(result, replaced=("host", "rule", "verdict"))


def test_long_urls_do_not_cause_combinatorial_explosion(spark):
    long_url = "https://x.test/" + "/".join(f"p{n}" for n in range(60))
    examples = spark.createDataFrame(
        [(long_url, "block"), (None, "allow")] * 20, EXAMPLE_SCHEMA
    )
    assert mine_rules(examples, basket_tokens=6).count() == 62


def test_rule_combines_host_and_query_tokens_of_long_url(spark):
    def build_url(page_id, host, query):
        slug = "-".join(f"s{page_id}x{position}" for position in range(30))
        return f"https://{host}.test/{slug}?{query}"

    cases = [
        ("bets", "free", "block"),
        ("bets", "help", "allow"),
        ("news", "free", "allow"),
    ]
    rows = [
        (build_url(n, host, query), verdict)
        for n, (host, query, verdict) in enumerate(cases * 20)
    ]
    rules = mine_rules(
        spark.createDataFrame(rows + [(None, "allow")] * 20, EXAMPLE_SCHEMA)
    )
    block_rules = rules.where("verdict = 'block'").select(
        "tokens", "confidence", "support"
    )
    assert block_rules.collect() == [(["host:bets", "query:free"], 1.0, 0.25)]


def test_frequent_padding_tokens_do_not_change_mined_rules(spark):
    rng, rows = random.Random(15), []
    for _ in range(300):
        words = rng.sample("abcdef", 4)
        is_blocked = ({"a", "b", "c"} <= set(words)) != (rng.random() < 0.05)
        rows.append((words, "block" if is_blocked else "allow"))

    def mine_with_padding(padding):
        urls = [
            ("https://x.test/" + padding.join(words), verdict)
            for words, verdict in rows
        ]
        return sorted(mine_rules(spark.createDataFrame(urls, EXAMPLE_SCHEMA)).collect())

    baseline_rules = mine_with_padding("/")
    assert (["path:a", "path:b", "path:c"], "block") in [
        rule[:2] for rule in baseline_rules
    ]
    assert mine_with_padding("".join(f"/p{n}/" for n in range(40))) == baseline_rules


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], EXAMPLE_SCHEMA)
    rules = mine_rules(empty_df)
    sites = site_rules(spark, [])
    pages_df = spark.createDataFrame(
        [(1, "http://a.test/")], "page_id long, url string"
    )
    assert filter_urls(pages_df, sites, rules).first().verdict == "allow"
    assert filter_urls(pages_df.limit(0), sites, rules).collect() == []
