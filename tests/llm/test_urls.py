"""Tests for URL filtering with longest-match rule precedence."""

import random
from collections import Counter

import pytest

from tests.llm.support import with_colliding_columns
from tests.support import (
    assert_same_rows,
    collect_multiset,
    get_executed_plan,
    create_df,
    run_sql,
    sample_dir,
    collect_tuples,
)
from tillhouse.llm import jobs_sql
from tillhouse.llm.jobs import URL_RULES, url_verdicts
from tillhouse.llm.urls import MAX_TRIE_CHARS, UrlRule, apply_url_rules


def create_pages_df(spark, rows):
    return with_colliding_columns(create_df(spark, "page_id long, url string", rows))


def test_url_verdicts_match_reference_sql_without_shuffle(spark):
    verdicts = url_verdicts(spark, sample_dir("sf0.1"))
    assert_same_rows(verdicts, run_sql(jobs_sql.URL_VERDICTS, sample_dir("sf0.1")))
    assert "Exchange" not in get_executed_plan(verdicts)


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "http://Shop.EXAMPLE.com/en/x?a=/b#c": (
            "shop.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://É.com:80/": ("É.com:80", "/", None, "block"),
        "a\n://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
        f"://{'a.' * 10**5}com{'/' * 10**5}": (
            f"{'a.' * 10**5}com",
            "/" * 10**5,
            "com/",
            "allow",
        ),
    }
    verdicts = apply_url_rules(
        create_pages_df(spark, [(None, url) for url in expected] * 2),
        URL_RULES,
        default="block",
    )
    assert collect_multiset(verdicts, "host", "path", "rule", "verdict") == Counter(
        [*expected.values()] * 2
    )


@pytest.mark.parametrize("max_trie_chars", [MAX_TRIE_CHARS, 200])
def test_trie_matches_brute_force_search(spark, max_trie_chars):
    rng = random.Random(0)

    def generate_host_and_path():
        path = "".join(rng.choices("ab/", k=rng.randrange(4)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), rng.choice(
            ["", *[f"/{path}"] * 5]
        )

    def match_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        candidates = [
            (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
            for rule in matching_rules
        ]
        return max(candidates, default=(0, "allow", None))[1:]

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(80)
    ]
    url_parts = [generate_host_and_path() for _ in range(900)]
    pages = create_pages_df(
        spark,
        [
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    verdicts = sorted(
        collect_tuples(
            apply_url_rules(pages, rules, max_trie_chars=max_trie_chars),
            "page_id",
            "verdict",
            "rule",
        )
    )
    assert [row[1:] for row in verdicts] == [
        match_brute_force(*parts) for parts in url_parts
    ]


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert collect_tuples(apply_url_rules(create_pages_df(spark, []), URL_RULES)) == []
    assert collect_tuples(
        apply_url_rules(create_pages_df(spark, [(1, "http://a/")]), []), "verdict"
    ) == [("allow",)]
    with pytest.raises(ValueError):
        UrlRule("deny", "com")
