"""Tests for URL rule matching, using a brute-force reference that checks every rule against every URL."""

import re
from itertools import product
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from shelfcast.llm import url_rules
from shelfcast.llm.queries import SITE_RULES, url_verdicts
from shelfcast.llm.url_rules import (
    compile_patterns,
    compile_site_rules,
    index_rules,
    apply_url_rules,
)
from tests.llm.corpus import create_df, sort_rows, pages

HOSTS = [
    *(
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "notexample.com",
        "example.com.org",
        "example.com:80",
    ),
    *(
        "com",
        ".com",
        "x.net",
        "É.NET",
        "exampleXcom",
        "user@example.com",
        "",
        "a\n.com",
        "example.com.",
        "日本.テスト",
    ),
]
PATHS = [
    "",
    "/\n",
    *"/ /en /en/ /EN/x /en/a.b?q=1#f ?/en/ #/en/ /es/ /fr/x /x/net/fr/ /a+(b".split(),
]
EDGE_CASE_URLS = [
    None,
    "",
    "com/",
    "://",
    "a:b://x.net/es/",
    "x?y=http://example.com/en/",
    "h://" + "a." * 20_000 + "com/",
]


def reference_match_url(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


def build_site_rules(spark, rules):
    return compile_site_rules(
        create_df(spark, rules, "verdict string, host string, path string")
    )


def build_pattern_rules(spark, rules):
    return compile_patterns(create_df(spark, rules, "verdict string, pattern string"))


def test_indexed_lookup_matches_brute_force(spark):
    extra_rules = [
        ("block", "example.com", "/e"),
        ("allow", "x.net", ""),
        ("block", "com", "/a+("),
        ("block", "テスト", "/"),
    ]
    rules = [*SITE_RULES, *SITE_RULES, *extra_rules, ("allow", "net", "/es/")]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    rows += [rows[10], rows[10], (None, urls[11], None)]
    verdicts_df = apply_url_rules(
        pages(spark, rows), build_site_rules(spark, [*rules, ("block", None, "/")])
    ).drop("pattern")
    assert sort_rows(verdicts_df) == sort_rows(
        (page_id, *reference_match_url(url, rules)) for page_id, url, _ in rows
    )


def test_patterns_apply_when_no_site_rule_matches(spark):
    pattern_rules = [
        ("allow", "/soundtrack/"),
        *(
            ("block", pattern)
            for pattern in ("||casino^", "/ban*er/", ".exe^", "track")
        ),
    ]
    expected = {
        "http://m.Casino-win.org/a": ("block", "||casino^"),
        "http://casinos.org/": ("allow", None),
        "http://a.org/casino/": ("allow", None),
        "http://a.org/banner/1": ("block", "/ban*er/"),
        "http://a.org/get?file=setup.EXE": ("block", ".exe^"),
        "http://a.org/the.exercise": ("allow", None),
        "http://a.org/backtracking": ("block", "track"),
        "http://a.org/soundtrack/": ("allow", "/soundtrack/"),
        "http://casino.com/": ("allow", None),
    }
    rules_df = build_pattern_rules(spark, pattern_rules).unionByName(
        build_site_rules(spark, list(SITE_RULES))
    )
    verdicts_df = apply_url_rules(
        pages(spark, [(page_id, url, "") for page_id, url in enumerate(expected)]),
        rules_df,
    )
    assert [
        (row.verdict, row.pattern) for row in verdicts_df.orderBy("page_id").collect()
    ] == list(expected.values())


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("com",)] * 5 + [("en",)] * 3 + [("shop",)] * 2, "token string"
    )
    index_df = index_rules(
        build_site_rules(
            spark, [("block", "shop.com", "/en/"), ("block", "com", "/en/unseen")]
        ),
        tokens_df,
    )
    assert sort_rows(index_df.select("rule", "token")) == [
        ("com/en/unseen", "en"),
        ("shop.com/en/", "shop"),
    ]


def test_candidates_are_sorted_by_regex_before_evaluation(spark):
    with mock.patch.object(
        url_rules, "materialize", wraps=url_rules.materialize
    ) as materialize_spy:
        apply_url_rules(
            pages(spark, [(1, "http://a.com/", "")]),
            build_site_rules(spark, list(SITE_RULES)),
        )
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    after_sort, before_sort = plan.split("Sort [expression")
    assert "regexp_instr" in after_sort and "regexp_instr" not in before_sort


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    single_page_df = pages(spark, [(1, "http://a.com/", "")])
    assert (
        apply_url_rules(
            pages(spark, []), build_site_rules(spark, list(SITE_RULES))
        ).collect()
        == []
    )
    assert sort_rows(
        apply_url_rules(single_page_df, build_site_rules(spark, []), default="block")
    ) == [(1, "a.com", "/", None, "block", None)]
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        build_site_rules(spark, [("deny", "com", "/")]).collect()


def test_url_verdicts_query_matches_brute_force(spark, sample_dir, sample_pages):
    rows_by_id = {row.page_id: row for row in url_verdicts(spark, sample_dir).collect()}
    assert len(rows_by_id) == len(sample_pages)
    for page_id, url, _ in sample_pages:
        *match_fields, verdict = reference_match_url(url, SITE_RULES)
        assert rows_by_id[page_id][1:5] == (
            *match_fields,
            "block" if rows_by_id[page_id].pattern else verdict,
        )
