"""Tests that URL rules match on host and path and that blocks propagate to aliases. All URLs are synthetic."""

import pytest

from bidyard.errors import ConstraintError
from bidyard.llm.queries import URL_RULES
from bidyard.llm.url_filters import filter_urls, extract_page_links, create_url_rules
from bidyard.runtime import create_local_dataframe
from tests.llm.corpora import documents, in_order, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark, either_size):
    cases = [
        (
            "https://Shop.EXAMPLE.com/en/1?x=/#y",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/2",
            "a.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/fr/x://y\nz", "net", "/fr/x://y\nz", "net/fr/", "block"),
        ("http://example.net/fr", "example.net", "/fr", None, "allow"),
        ("http://example.com?q=/en/", "example.com", "", None, "allow"),
        ("http://É.example.net:80/es/", "É.example.net:80", "/es/", None, "allow"),
        (
            f"http://{'a.' * 5000}net/es/",
            f"{'a.' * 5000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (0, cases[1]), (None, cases[0])]
    pages_df = documents(
        spark,
        [(page_id, case[0], None) for page_id, case in cases_with_ids],
        PAGE_SCHEMA,
    )
    actual = collect_sorted_rows(
        filter_urls(pages_df, create_url_rules(spark, URL_RULES)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == in_order((page_id, *case[1:]) for page_id, case in cases_with_ids)


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, either_size
):
    conflicting_rules = [("block", "tie.test"), ("allow", "tie.test")]
    rules_df = create_url_rules(
        spark, [("block", "bad.test/"), ("allow", "good.test/"), *conflicting_rules]
    )
    cases = [
        (
            "http://mirror.test/1",
            make_canonical_link_html("https://bad.test/never-crawled"),
            "block",
        ),
        (
            "http://far.test/",
            '<meta http-equiv="refresh" content="0; url=//MIRROR.test/1#top">',
            "block",
        ),
        ("http://bad.test/2", make_canonical_link_html("http://origin.test"), "block"),
        ("https://origin.test/", "", "block"),
        ("http://hop.test/0", None, "block"),
        ("http://bad.test/3", make_canonical_link_html("http://both.test/"), "block"),
        ("http://good.test/3", make_canonical_link_html("http://both.test/"), "allow"),
        ("http://both.test/", make_canonical_link_html("/"), "allow"),
        ("http://mirror.test/1?page=2", "<p>" * 100_000, "allow"),
        ("http://tie.test/", "", "allow"),
        (None, make_canonical_link_html("http://bad.test/2"), "allow"),
    ]
    redirects = [
        (f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(12)
    ]
    redirects += [
        ("http://hop.test/12", "http://bad.test/"),
        ("http://hop.test/5", "http://hop.test/2"),
        (None, None),
    ]
    pages_df = documents(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    verdicts_df = filter_urls(
        pages_df,
        rules_df,
        create_local_dataframe(spark, redirects, "url string, target string"),
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == in_order(
        (page_id, case[2]) for page_id, case in enumerate(cases)
    )


def test_extracts_links_from_tags_and_ignores_comments_and_scripts(spark):
    cases = {
        "<LINK\nhref='../up?a=1&amp;b=2&copy=3' REL=Canonical />": [
            "http://site.test/up?a=1&b=2&copy=3"
        ],
        "<meta content=\"5;URL='next'\" http-equiv=Refresh>": [
            "http://site.test/dir/next"
        ],
        "x" * 500_000 + make_canonical_link_html("/late"): ["http://site.test/late"],
        f"<!-- {make_canonical_link_html('/a')} --><script>'{make_canonical_link_html('/b')}'</script><!-- {make_canonical_link_html('/c')}": [],
        '<link rel="stylesheet" href="/style"><a rel="canonical" href="/a"><meta name="x" content="0;url=/y">': [],
        make_canonical_link_html("http://[broken"): [None],
    }
    pages_df = documents(
        spark, [(0, "http://site.test/dir/page", html) for html in cases], PAGE_SCHEMA
    )
    assert collect_sorted_rows(extract_page_links(pages_df), "target") == in_order(
        (target,) for targets in cases.values() for target in targets
    )


@pytest.mark.parametrize(
    "rule",
    [("deny", "bad.test/"), ("block", None), ("block", "/path"), (None, "bad.test/")],
)
def test_malformed_rule_raises(spark, rule):
    with pytest.raises(ConstraintError):
        filter_urls(documents(spark, [], PAGE_SCHEMA), create_url_rules(spark, [rule]))


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_sorted_rows(
            filter_urls(
                documents(spark, [], PAGE_SCHEMA), create_url_rules(spark, URL_RULES)
            )
        )
        == []
    )
    pages_df = documents(spark, [(1, "http://a.test/", "")], PAGE_SCHEMA)
    assert collect_sorted_rows(
        filter_urls(pages_df, create_url_rules(spark, [])), "verdict"
    ) == [("allow",)]
