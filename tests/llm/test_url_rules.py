"""Test the glob automaton against regexes and URL verdicts against a Python reference. The URLs are made up."""

import random
import re
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import queries
from demandlake.llm.shift_and import GlobAutomaton, escape
from demandlake.llm.url_lists import classify_urls_by_table
from demandlake.llm.url_rules import (
    ALLOW,
    BLOCK,
    BLOCKED_KEYWORDS,
    UrlRule,
    classify_urls,
)
from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*b": "[^/]*b",
    "**a": ".*a",
    "\\*": r"\*",
    "a*/": "a[^/]*/",
}

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/x",
    "http://www.example.com/EN/",
    "http://a.www.example.com/en/#/fr/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/x",
    "http://a.net/%65s/x",
    "http://oilspills.org/",
    "http://cheap-pills.org:8080/",
    "http://ÉX.NET/fr/é",
    "http://net/es/",
    "http://net/es",
    "http://site.org/a.net/fr/",
    "http://site.org/?next=http://a.net/fr/",
    "x\n://a.net/fr/\ny",
    "http://m.casino-win.example.org",
    "http://m.casino-win.example.com/de/",
    "http://roads-online.org/casino.html",
    f"http://{'sub.' * 20_000}example.net/fr/{'x' * 20_000}",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=60),
    st.lists(st.text("abé/*\n", max_size=7), min_size=1, max_size=20),
)
def test_automaton_agrees_with_equivalent_regexes(patterns, texts):
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, parts)), re.DOTALL)
        for parts in patterns
    ]
    matches = (
        GlobAutomaton(list(map("".join, patterns)))
        .first_match(pa.array(texts))
        .to_pylist()
    )
    assert matches == [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), None)
        for text in texts
    ]


def test_patterns_can_span_multiple_machine_words():
    literals = [f"{'*?' * 50}site-{n}" for n in range(300)]
    matches = GlobAutomaton(list(map(escape, literals))).first_match(
        pa.array([*literals, "site-1"])
    )
    assert matches.to_pylist() == [*range(300), None]


def reference_verdict(url: str | None) -> tuple:
    def find_longest_match(host: str, path: str) -> UrlRule | None:
        matches = [
            r
            for r in queries.SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        return max(matches, key=lambda rule: len(str(rule)), default=None)

    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    if rule := find_longest_match(host, path):
        return host, path, str(rule), rule.verdict
    normalized_host = host.partition(":")[0].rstrip(".")
    if rule := find_longest_match(normalized_host, unquote(path) or "/"):
        return host, path, None, rule.verdict
    words = re.split("[.-]", normalized_host.rpartition(".")[0])
    return host, path, None, ALLOW if set(words).isdisjoint(BLOCKED_KEYWORDS) else BLOCK


def test_verdicts_match_reference_for_typical_and_edge_case_urls(
    spark, small_dir, tmp_path
):
    urls = (
        pq.read_table(f"{small_dir}/pages.parquet")["url"].to_pylist()
        + EDGE_CASE_URLS * 2
    )
    pages = pa.table(
        {"page_id": [n % 100 or None for n in range(len(urls))], "url": urls}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = [
        (page["page_id"], *reference_verdict(page["url"])) for page in pages.to_pylist()
    ]
    assert collect_sorted_tuples(
        queries.url_verdicts(spark, str(tmp_path)).drop("fallback")
    ) == sorted(expected, key=repr)


def test_rule_table_split_across_automata_matches_single_automaton(spark):
    rng = random.Random(0)
    labels = ["a", "b", "Ab", "org"]

    def sample_host_and_path(choices: list[str]) -> tuple[str, str]:
        return ".".join(rng.choices(choices, k=rng.randint(1, 3))), rng.choice(
            ["", "/", "/x", "/x/y"]
        )

    rules = [
        (
            rng.choice([ALLOW, BLOCK]),
            *sample_host_and_path(labels * 4 + ["*b", "?"]),
            rng.randrange(2),
        )
        for _ in range(60)
    ]
    urls = [
        f"http://{''.join(sample_host_and_path([*labels, 'other']))}"
        for _ in range(300)
    ] + [None, "", EDGE_CASE_URLS[-1]]
    pages = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )
    rules_df = spark.createDataFrame(
        [*rules, *rules, (BLOCK, None, None, None)],
        ["verdict", "host", "path", "priority"],
    )
    columns = ["page_id", "host", "path", "rule", "priority", "verdict", "key"]
    expected = collect_sorted_tuples(
        classify_urls(pages, [UrlRule(*rule) for rule in rules], normalize=True),
        *columns,
    )
    assert (
        collect_sorted_tuples(
            classify_urls_by_table(pages, rules_df, automaton_rules=3, tile_urls=20),
            *columns,
        )
        == expected
    )
    assert collect_sorted_tuples(
        classify_urls_by_table(pages, rules_df.limit(0)).select("verdict").distinct()
    ) == [(ALLOW,)]


def test_rule_precedence_is_priority_then_length_then_block(spark):
    rules = [
        UrlRule(ALLOW, "a.org", "/x"),
        UrlRule(BLOCK, "?.org", "/x"),
        UrlRule(ALLOW, "A.org", "/x/*.pdf"),
        UrlRule(BLOCK, "org", "/**.exe", priority=1),
    ]
    urls = [
        "s://a.org/x",
        "s://a.org/x/y.pdf",
        "s://a.org/x/y/z.pdf",
        "s://a.org/x/y.pdf.exe",
        None,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )
    assert collect_sorted_tuples(
        classify_urls(pages, rules, default=BLOCK), "page_id", "rule", "verdict", "key"
    ) == [
        (0, "?.org/x", BLOCK, "mine"),
        (1, "A.org/x/*.pdf", ALLOW, "mine"),
        (2, "?.org/x", BLOCK, "mine"),
        (3, "org/**.exe", BLOCK, "mine"),
        (4, None, BLOCK, "mine"),
    ]
    assert collect_sorted_tuples(
        classify_urls(pages, []).select("rule", "verdict").distinct()
    ) == [(None, ALLOW)]


def test_rejects_malformed_rules():
    for arguments in (("maybe", "a.org"), (ALLOW, "a.org/x"), (ALLOW, "a.org", "x")):
        with pytest.raises(ValueError):
            UrlRule(*arguments)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], "url string"), queries.SITE_RULES
        ).collect()
        == []
    )


def test_equivalent_urls_match_same_rule_after_normalization(spark):
    blocked = ("example.com", "/en/a", BLOCK)
    expected = {
        "http://example.com/en/a": blocked,
        " HTTP://some@one@Example.COM.:8080/en/a?b#c ": blocked,
        "http://%45xample.com/%65n/\na": blocked,
        "http://example.com/../fr/%2e%2E//en/./a": blocked,
        "http://example.com/en/"
        + "a/" * 50_000: ("example.com", "/en/" + "a/" * 50_000, BLOCK),
        "http://example.com@other.test/en/": ("other.test", "/en/", ALLOW),
        "http://example.com/en%2fa%c3%a9%2565%zz%": (
            "example.com",
            "/en%2Fa%C3%A9%2565%zz%",
            ALLOW,
        ),
        "http://example.com/en/..": ("example.com", "/", ALLOW),
        "http://example.com/.en/.../": ("example.com", "/.en/.../", ALLOW),
        "http://[::1]:80": ("[::1]", "/", ALLOW),
        "example.com/en/": ("", "", ALLOW),
        None: ("", "", ALLOW),
    }
    pages = spark.createDataFrame([(url,) for url in expected], "url string")
    classified = classify_urls(
        pages, [UrlRule(BLOCK, "example.com", "/en/")], normalize=True
    )
    assert {
        row.url: (row.host, row.path, row.verdict) for row in classified.collect()
    } == expected
