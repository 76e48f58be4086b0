"""Test URL verdicts against a brute-force reference that checks every rule and term. All URLs are made up."""

import random
import re
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from boothplan.llm import queries
from boothplan.llm.url_filter import UrlVocabulary, drop_blocked_pages, classify_urls
from boothplan.llm.url_rules import ALLOW, BLOCK, UrlRule
from boothplan.operators import small
from boothplan.operators.small import create_small_dataframe
from tests.comparison import assert_rows, get_physical_plan

RULE_SCHEMA = "verdict string, host string, path string"


@pytest.fixture
def pages(spark):
    return lambda urls: create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )


@pytest.fixture(params=["list", "small table", "large table"])
def given(request, spark, monkeypatch):
    """Return a function that converts rules to a list, a small DataFrame or a DataFrame treated as large."""
    if request.param == "large table":
        monkeypatch.setattr(small, "MAX_SMALL_ROWS", 1)
    return (
        list
        if request.param == "list"
        else lambda rules: create_small_dataframe(spark, rules, RULE_SCHEMA)
    )


def count_occurrences(term: str, url: str) -> int:
    letter = "[a-z\x80-\U0010ffff]"
    lookbehind = "" if term[0] == "*" else f"(?<!{letter})"
    lookahead = "" if term[-1] == "*" else f"(?!{letter})"
    return len(
        re.findall(
            f"{lookbehind}(?={re.escape(term.strip('*'))}{lookahead})",
            unquote(url).lower(),
        )
    )


def reference_url_verdict(
    url: str | None, rules: tuple[UrlRule, ...], vocabulary: UrlVocabulary
) -> tuple:
    url = url or ""
    host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    strict_count = sum(count_occurrences(term, url) for term in vocabulary.strict)
    soft_weights = [
        weight
        for term, weight in vocabulary.soft.items()
        if count_occurrences(term, url)
    ]
    blocked_by_terms = (
        strict_count
        or len(soft_weights) >= vocabulary.min_soft_terms
        and sum(soft_weights) >= vocabulary.min_soft_weight
    )
    verdict = rule.verdict if rule else BLOCK if blocked_by_terms else ALLOW
    terms = [
        term.strip("*")
        for term in (*vocabulary.strict, *vocabulary.soft)
        if count_occurrences(term, url)
    ]
    return (
        host,
        path,
        rule and rule.host + rule.path,
        verdict,
        strict_count,
        len(soft_weights),
        sum(soft_weights),
        terms,
    )


def test_classifies_sample_pages_without_shuffle_or_reading_html(spark, sample):
    verdicts_df = queries.url_verdicts(spark, sample)
    page_rows = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            *reference_url_verdict(page["url"], queries.URL_RULES, UrlVocabulary()),
        )
        for page in page_rows
    ]
    assert sorted(map(tuple, verdicts_df.collect())) == sorted(expected)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


def test_random_urls_with_overlapping_terms_match_reference(pages, given):
    rng = random.Random(0)
    vocabulary = UrlVocabulary(
        ("*abab*", "bb*", "*éa"), {"a": 1, "ab": 2, "b": 3, "a-b": 1, "é": 2}, 2, 4
    )
    rules = (
        UrlRule(BLOCK, "a", "/"),
        UrlRule(ALLOW, "b.a", "/"),
        UrlRule(ALLOW, "a", "/a/b"),
        UrlRule(BLOCK, "ab"),
    )
    parts = [*"aaabbA..//-?#7éÉ\n", "://", "%61", "%C3%A9", "%", "%ff"]
    prefixes = rng.choices(["", "h://", "h://b.", "h://a/a"], k=6000)
    urls = [
        prefix + "".join(rng.choices(parts, k=rng.randrange(14))) for prefix in prefixes
    ]
    results = classify_urls(pages(urls), given(rules), vocabulary).collect()
    assert sorted(row.page.page_id for row in results) == list(range(len(urls)))
    assert {row.page.url: row[1:] for row in results} == {
        url: reference_url_verdict(url, rules, vocabulary) for url in urls
    }
    assert len({(row.rule, row.verdict) for row in results}) == 6


def test_blocks_one_strict_or_multiple_soft_terms_and_allows_benign_words(pages):
    blocked = [
        *(
            "https://bestpornsite.example/",
            "http://example.com/XXX/1",
            "http://example.com/?q=%78%78x",
        ),
        *(
            "https://casino-bonus.example/",
            "http://shop.example/cheap_pills",
            "http://example.com/sex4you/nude",
        ),
    ]
    allowed = [
        *(
            "https://essex.example/sextant",
            "http://specialist.example/alphabet",
            "http://example.com/xxxl-shirts",
        ),
        *(
            "https://casino.example/casino/casino",
            "http://example.org/adult/sex-education",
            "http://free.example/win",
        ),
    ]
    verdicts_df = classify_urls(pages(blocked + allowed)).select("page.url", "verdict")
    assert_rows(
        verdicts_df,
        [(url, BLOCK) for url in blocked] + [(url, ALLOW) for url in allowed],
    )


def test_longest_rule_takes_precedence_over_shorter_rules_and_terms(pages):
    expected = {
        "https://WWW.Example.NET/en/xxx?x#y": (
            "www.example.net",
            "/en/xxx",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "https://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "https://cabinet/a://example.com/de/": (
            "cabinet",
            "/a://example.com/de/",
            None,
            ALLOW,
        ),
        "example.com/de/": ("", "", None, ALLOW),
    }
    verdicts_df = classify_urls(pages(expected), queries.URL_RULES).select(
        "page.url", "host", "path", "rule", "verdict"
    )
    assert_rows(verdicts_df, [(url, *fields) for url, fields in expected.items()])


def test_rule_length_ties_prefer_longer_host_then_block(pages, given):
    rules = [
        UrlRule(BLOCK, "b", "/x/"),
        UrlRule(ALLOW, "A.b", "/"),
        UrlRule(ALLOW, "c"),
        UrlRule(BLOCK, "c"),
    ]
    verdicts_df = classify_urls(pages(["h://a.b/x/", "h://c"]), given(rules))
    assert_rows(verdicts_df.select("rule", "verdict"), [("a.b/", ALLOW), ("c", BLOCK)])


def test_handles_edge_case_rows_and_column_name_collisions(pages, given):
    long_url = "http://example.com/" + "a/" * 500_000
    pages_df = pages([None, "", "://", long_url, long_url + "xxx", "xxx", "xxx"]).union(
        pages([None])
    )
    colliding_columns = (
        "page",
        "host",
        "path",
        "rule",
        "verdict",
        "hits",
        "address",
        "odd.name",
    )
    pages_df = pages_df.selectExpr(
        "nullif(page_id, 1) AS page_id",
        "url",
        *(f"'mine' AS `{name}`" for name in colliding_columns),
    )
    allowed_df = drop_blocked_pages(pages_df, given(queries.URL_RULES))
    assert allowed_df.columns == pages_df.columns
    assert_rows(
        allowed_df.select("page_id", "verdict"),
        [(page_id, "mine") for page_id in (0, 0, None, 2, 3)],
    )
    assert classify_urls(pages_df.limit(0), given([])).isEmpty()
    assert (
        drop_blocked_pages(pages_df, vocabulary=UrlVocabulary((), {})).count()
        == pages_df.count()
    )


def test_large_blocklist_with_rules_and_pages_skewed_to_one_host(spark):
    url_exprs = (
        "if(id % 3 = 0, 'blogs.example', 'site' || id || '.example') AS host",
        "'/u' || id || '/' AS path",
    )
    rules_df = spark.range(0, 240_000, 2).selectExpr(
        f"'{BLOCK}' AS verdict", *url_exprs
    )
    edge_case_rules = [
        (BLOCK, None, "/"),
        (BLOCK, "site1.example", None),
        *[(ALLOW, "www.blogs.example", "/u6/")] * 2,
    ]
    pages_df = (
        spark.range(120_000)
        .selectExpr("id", *url_exprs)
        .selectExpr("id", "'h://www.' || host || path || 'x' AS url")
    )
    allowed_df = drop_blocked_pages(
        pages_df,
        rules_df.union(create_small_dataframe(spark, edge_case_rules, RULE_SCHEMA)),
    )
    assert sorted(allowed_df.toArrow()["id"].to_pylist()) == sorted(
        [6, *range(3, 120_000, 2)]
    )
    assert "Broadcast" not in get_physical_plan(allowed_df)


def test_rejects_malformed_rules_and_terms(pages, given):
    with pytest.raises(ValueError, match="not deny"):
        classify_urls(pages([]), given([UrlRule("deny", "net")]))
    for strict_terms in (["Upper"], ["two words"], ["*"], ["free*"]):
        with pytest.raises(ValueError, match="distinct, in lower case"):
            classify_urls(pages([]), vocabulary=UrlVocabulary(strict_terms))
