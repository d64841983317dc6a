import random

import pytest

from tests.llm.support import index_by_key, table
from thawline.llm import url_filter
from thawline.llm.components import connected_components
from thawline.llm.queries import URL_RULES
from thawline.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = [tuple(rule.values()) for rule in URL_RULES]
RULES += [
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    (None, "/", "block"),
    ("test", "/", None),
    RULES[0],
]


def canonical_link_html(target: str) -> str:
    return f"<head><LINK href='{target}' rel=canonical></head>"


# Synthetic pages as (URL, HTML, expected rule, expected verdict).
CASES = [
    ("HTTP://A.Example.NET/fr/1?x#y", None, "net/", "block"),
    ("https://a.example.net/en/1", "", "example.net/en/", "allow"),
    ("https://notexample.net/en/1", "x" * 300_000, "net/", "block"),
    ("https://example.com/De/1", None, None, "allow"),
    ("https://tie.test/", None, "tie.test/", "allow"),
    ("https://bare.net?/", None, None, "allow"),
    (None, canonical_link_html("http://spam.net/"), None, "allow"),
    ("spam.net/page", None, None, "allow"),
    (
        "http://mirror.test/a",
        canonical_link_html("//spam.net/a?utm_source=x"),
        None,
        "block",
    ),
    (
        "http://hop.test/x/y",
        '<meta http-equiv="refresh" content="0; URL=http://mirror.test:80/a">',
        None,
        "block",
    ),
    ("http://hop.test/z/w", canonical_link_html("../x/./y#top"), None, "block"),
    ("https://www.hop.test/x/y/", None, None, "block"),
    ("http://short.test/0", None, None, "block"),
    (
        "http://quiet.test/",
        f"<!-- {canonical_link_html('http://spam.net/a')} -->",
        None,
        "allow",
    ),
    ("http://mirror.test/a?page=2", None, None, "allow"),
    (
        "http://spam.net/copy",
        canonical_link_html("https://good.org/fr/1"),
        "net/",
        "block",
    ),
    (
        "http://vouched.test/",
        canonical_link_html("https://good.org/fr/1"),
        None,
        "allow",
    ),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(page_id, url, html) for page_id, (url, html, _, _) in enumerate(CASES)]
    hops = [(f"http://short.test/{n}", f"/{n + 1}") for n in range(3)] + [
        ("http://short.test/3", "http://end.net/")
    ]
    redirects_df = table(spark, [*hops, (None, None)], "url string, target string")
    pages_df = table(
        spark, [*rows, rows[0], (None, "http://no.id/", None)], PAGES_SCHEMA
    )
    return apply_url_rules(pages_df, table(spark, RULES, RULE_SCHEMA), redirects_df)


def test_block_propagates_to_aliases_unless_one_is_allowed(verdicts):
    rows = index_by_key(verdicts, "page_id")
    assert {n: (row.rule, row.verdict) for n, row in rows.items()} == {
        n: case[2:] for n, case in enumerate(CASES)
    }
    url_parts = [(rows[n].host, rows[n].path) for n in (0, 5, 6, 7)]
    assert url_parts == [
        ("a.example.net", "/fr/1"),
        ("bare.net", ""),
        ("", ""),
        ("", ""),
    ]
    assert (rows[0].inherited_rule, rows[10].inherited_rule) == (None, "net/")


def test_hub_url_is_evaluated_once_and_blocks_all_aliases(
    spark, as_if_huge, monkeypatch
):
    hub_url = "http://spam.net/hub"
    evaluated_urls = []
    original_with_rules = url_filter._with_rules

    def with_rules_spy(urls_df, rules):
        evaluated_urls.extend(row.url for row in urls_df.collect())
        return original_with_rules(urls_df, rules)

    monkeypatch.setattr(url_filter, "_with_rules", with_rules_spy)
    rows = [
        (
            n,
            f"http://site{n}.test/page",
            canonical_link_html(hub_url) if n % 3 == 0 else None,
        )
        for n in range(300)
    ]
    actual = index_by_key(
        apply_url_rules(
            table(spark, rows, PAGES_SCHEMA), table(spark, RULES, RULE_SCHEMA)
        ),
        "page_id",
    )
    assert evaluated_urls.count(hub_url) == 1
    assert [actual[n].verdict for n in range(300)] == ["block", "allow", "allow"] * 100


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), table(spark, [], RULE_SCHEMA)
        ).collect()
        == []
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 300)),
        (7, None),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {}
    for src, dst in (edge for edge in edges if None not in edge):
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        table(spark, edges, "a long, b long").select("a", "b")
    )
    assert dict(result_df.collect()) == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
