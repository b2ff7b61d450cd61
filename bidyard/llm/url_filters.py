"""Allow or block pages using URL rules, and propagate blocks to URL aliases.

Redirects and canonical links group URLs into alias classes that serve the same content. A URL that matches a rule gets
that rule's verdict. An unmatched URL is blocked if a rule blocks any URL in its class and no rule allows one.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from bidyard.errors import ConstraintError
from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.llm.components import connected_components
from bidyard.llm.storage import keep, with_row_id, workspace
from bidyard.operators.joins import Lookup, join_lookups, prepare_for_skew_join
from bidyard.runtime import create_local_dataframe

# Captures link and meta tags. Comments and scripts are also matched so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_ATTRIBUTE_VALUE_PREFIX = r"""\s*=\s*["']?\s*"""
_CANONICAL_LINK_PATTERN = rf"""(?is)^link(?=.*\srel{_ATTRIBUTE_VALUE_PREFIX}canonical\b).*?\shref{_ATTRIBUTE_VALUE_PREFIX}([^"'\s]*)"""
_META_REFRESH_PATTERN = rf"""(?is)^meta(?=.*\shttp-equiv{_ATTRIBUTE_VALUE_PREFIX}refresh\b).*?[;,]\s*url{_ATTRIBUTE_VALUE_PREFIX}([^"'\s]*)"""
# Require the semicolon so that query parameters, as in ``?a=1&copy=2``, are not decoded as entities.
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};")


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A table of a few rules such as ``("block", "example.com/en/")``: a verdict, and a host followed by a path."""
    return create_local_dataframe(spark, rules, "verdict string, rule string")


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to each row of ``pages`` (``page_id``, ``url``, ``html``) using ``rules`` (``verdict``, ``rule``).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, with
    ties going to allow. Aliases come from the pages' canonical links and meta refreshes, and from a crawl's
    ``redirects`` (``url``, ``target``); rules also apply to linked URLs that are not in ``pages``. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none matches), ``verdict`` and ``alias_class`` (the smallest normalised URL
    in the class).

    A URL that is null or has no ``://`` gets an empty host and path, has no class and is allowed. Null or empty HTML
    yields no links, long HTML is not truncated, and unresolvable links are ignored. Duplicate rows, and rows with a
    null or duplicate id, each get a verdict. A malformed rule raises ``ConstraintError``. Empty input returns no rows.
    """
    raw_links = (
        extract_page_links(pages)
        if redirects is None
        else extract_page_links(pages).union(redirects.select("url", "target"))
    )
    with workspace(pages.sparkSession) as scratch:
        links = scratch.store(raw_links.distinct())
        components = connected_components(
            links.select(
                *aliased_columns(
                    one=normalise_url("url"), other=normalise_url("target")
                )
            ),
            scratch,
        )
        linked_urls = links.select(
            *aliased_columns(url="explode(array(url, target))")
        ).distinct()
        all_urls = pages.select(
            "page_id", "url", *aliased_columns(is_page="true")
        ).unionByName(linked_urls, allowMissingColumns=True)
        parsed_urls = with_expressions(
            all_urls,
            host=extract_host("url"),
            path=extract_path("url"),
            node=normalise_url("url"),
        ).drop("url")
        urls = scratch.store(with_row_id(parsed_urls, "url_no"))
        urls_with_rules = urls.join(
            _match_best_rules(urls, rules), "url_no", "left"
        ).join(components, "node", "left")
        urls_with_classes = keep(
            with_expressions(urls_with_rules, alias_class="coalesce(root, node)").drop(
                "root", "node"
            )
        )
    inherits_block_cols = aliased_columns(
        inherits_block="bool_and(verdict = 'block') AND bool_or(verdict IS NULL)"
    )
    blocked_classes = (
        urls_with_classes.groupBy("alias_class")
        .agg(*inherits_block_cols)
        .filter("inherits_block")
    )
    joined_pages = urls_with_classes.filter("is_page").join(
        prepare_for_skew_join(blocked_classes), "alias_class", "left"
    )
    verdict_cols = aliased_columns(
        verdict="coalesce(verdict, IF(inherits_block, 'block', 'allow'))"
    )
    return joined_pages.select(
        "page_id", "host", "path", "rule", *verdict_cols, "alias_class"
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of every canonical link and meta refresh."""
    href_expr = " || ".join(
        f"regexp_extract(tag, {literal(pattern)}, 1)"
        for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
    )
    hrefs = f"array_remove(transform(regexp_extract_all(html, {literal(_TAG_PATTERN)}, 1), tag -> {href_expr}), '')"
    raw_links = pages.select("url", *aliased_columns(href=f"explode({hrefs})")).filter(
        "url IS NOT NULL"
    )
    return raw_links.select(
        "url", arrow_udf(_resolve_urls, "string")("url", "href").alias("target")
    )


def extract_host(url: str) -> str:
    """Return SQL for the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased (ASCII only)."""
    raw_host = f"coalesce(regexp_extract({url}, '://([^/?#]*)', 1), '')"
    return (
        f"translate({raw_host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def extract_path(url: str) -> str:
    """Return SQL for the path: the text after the host up to ``?`` or ``#``."""
    return f"coalesce(regexp_extract({url}, '://[^/?#]*([^?#]*)', 1), '')"


def normalise_url(url: str) -> str:
    """Return SQL for a page key of host, path and query, ignoring scheme and fragment; null if there is no host."""
    return f"nullif({extract_host(url)}, '') || '/' || regexp_extract({url}, '://[^/?#]*/?([^#]*)', 1)"


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched ``url_no``, joining on host suffixes."""
    domain_expr = "substring_index(rule, '/', 1)"
    rule_cols = aliased_columns(
        domain=extract_host("'://' || rule"),
        prefix=f"substring(rule, length({domain_expr}) + 1)",
    )
    rule_lookup = Lookup.store(
        rules.select("verdict", "rule", *rule_cols).distinct(), ["domain"]
    )
    malformed_count_expr = (
        "count_if((verdict IN ('allow', 'block') AND domain != '') IS NOT TRUE)"
    )
    rule_stats = rule_lookup.table.agg(
        *aliased_columns(
            malformed=malformed_count_expr,
            labels="coalesce(max(size(split(domain, '[.]'))), 1)",
        )
    ).first()
    if rule_stats.malformed:
        raise ConstraintError(
            f"{rule_stats.malformed} URL rules lack a host, or a verdict of 'allow' or 'block'."
        )
    suffixes_expr = f"array_distinct(transform(sequence(1, {rule_stats.labels}), labels -> substring_index(host, '.', -labels)))"
    url_domains = urls.select(
        "url_no", "path", *aliased_columns(domain=f"explode({suffixes_expr})")
    )
    matches = join_lookups(url_domains, rule_lookup, row_id="url_no").filter(
        "startswith(path, prefix)"
    )
    best_matches = matches.groupBy("url_no").agg(
        *aliased_columns(best="min(struct(-length(rule) AS shortness, verdict, rule))")
    )
    return best_matches.select("url_no", "best.rule", "best.verdict")


def _resolve_urls(urls: pa.Array, hrefs: pa.Array) -> pa.Array:
    def resolve_href(url: str, href: str) -> str | None:
        try:
            return urljoin(
                url,
                _HTML_ENTITY_PATTERN.sub(lambda entity: html.unescape(entity[0]), href),
            )
        except ValueError:
            return None

    return pa.array(map(resolve_href, urls.to_pylist(), hrefs.to_pylist()), pa.string())
