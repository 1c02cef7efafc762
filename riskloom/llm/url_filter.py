"""URL blocklist filtering that also covers the aliases of blocked pages.

Redirects and canonical links form a graph of URLs that refer to the same page. A block propagates
to all aliases in a connected component, but an explicit allow always takes precedence.
Everything runs as DataFrame operations. The HTML is read once, and only URLs are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    every,
    explode,
    inline,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from riskloom.llm.equivalence import find_equivalence_classes
from riskloom.llm.text import ascii_lower, extract_matches, null_to_empty
from riskloom.llm.urls import extract_host, extract_path, extract_query, resolve
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"
# Subdomains that conventionally redirect to, or serve the same pages as, their parent domain.
MIRROR_SUBDOMAINS = ("www", "m")

_LINK_PATTERNS = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical["'\s/>])[^<>]*\shref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*[;,]\s*url\s*=\s*["']?([^"'\s>]+)""",
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of `(host, path, verdict)` rules. Prefer reading long lists from files."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(
            rule_structs.cast(
                "array<struct<host: string, path: string, verdict: string>>"
            )
        )
    )


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirrors: Sequence[str] = MIRROR_SUBDOMAINS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the directly matching `rule`, `verdict` and `blocked_alias` for each row of `pages`.

    A rule (`host`, `path`, `verdict`) matches URLs on that host or its subdomains by path prefix, and
    the longest matching rule applies. A page with no matching rule is blocked if one of its aliases is
    blocked (reported in `blocked_alias`) and none is explicitly allowed; otherwise it is allowed.

    Aliases come from all canonical links and meta refresh redirects in `html`, from the crawler's
    `redirects` (`url`, `target`), and from stripping `mirrors` subdomains and treating an empty path
    as `/`. Aliases need not appear in `pages`. The URL scheme and fragment are ignored.

    A null URL, or one without `://`, has an empty host and path and is allowed. Null HTML has no
    links, and HTML is never truncated. Allow takes precedence between rules of equal length. Rules
    with a null host or verdict are ignored, and a null path matches all paths. Rows with null ids and
    duplicate rows are preserved, empty input produces empty output, and other columns are ignored.
    """
    url = null_to_empty("url")
    pages = materialize(
        pages.select(
            "page_id",
            *_host_and_path(url),
            _normalize_url(url).alias("address"),
            _extract_link_targets(url).alias("targets"),
        )
    )
    aliases = find_equivalence_classes(_build_alias_edges(pages, redirects, mirrors))
    aliases = aliases.select(
        col("node").alias("address"), "root", *_host_and_path(col("node"))
    )
    host_paths = (
        pages.select("host", "path").union(aliases.select("host", "path")).distinct()
    )
    # Force a sort-merge join: this table grows with the crawl, but URLs compress so well that Spark would underestimate its size.
    rule_matches = materialize(_match_rules(host_paths, rules)).hint("merge")

    blocked_components = (
        lookup(aliases, rule_matches, ["host", "path"], "inner")
        .groupBy("root")
        .agg(
            every(col("verdict") == BLOCK).alias("blocked"),
            F.min("address").alias("blocked_alias"),
        )
        .filter("blocked")
    )
    inherited_blocks = lookup(
        aliases, blocked_components.hint("merge"), ["root"], "inner"
    ).select("address", "blocked_alias")
    evaluated_pages = lookup(
        lookup(pages, rule_matches, ["host", "path"]), inherited_blocks, ["address"]
    )
    verdict = coalesce("verdict", when(isnull("blocked_alias"), ALLOW), lit(BLOCK))
    blocked_alias = when(isnull("rule"), col("blocked_alias")).alias("blocked_alias")
    return evaluated_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), blocked_alias
    )


def _host_and_path(url: Column) -> list[Column]:
    return [extract_host(url).alias("host"), extract_path(url).alias("path")]


def _normalize_url(url: Column) -> Column:
    """Normalize a URL for use as a node id in the alias graph. Return null if it has no host."""
    return concat(
        lit("http://"),
        nullif(extract_host(url), lit("")),
        extract_path(url),
        extract_query(url),
    )


def _extract_link_targets(url: Column) -> Column:
    references = array_distinct(
        concat(
            *(
                extract_matches(null_to_empty("html"), pattern, 1)
                for pattern in _LINK_PATTERNS
            )
        )
    )
    unescaped = transform(
        references, lambda reference: replace(reference, lit("&amp;"), lit("&"))
    )
    return transform(
        transform(unescaped, lambda reference: resolve(reference, url)), _normalize_url
    )


def _build_alias_edges(
    pages: DataFrame, redirects: DataFrame | None, mirrors: Sequence[str]
) -> DataFrame:
    explicit_edges = pages.select(
        col("address").alias("src"), explode("targets").alias("dst")
    )
    if redirects is not None:
        explicit_edges = explicit_edges.union(
            redirects.select(
                _normalize_url(null_to_empty("url")),
                _normalize_url(null_to_empty("target")),
            )
        )

    implicit_target = regexp_replace("src", r"^(http://[^/?]*+)(?!/)", "$1/")
    if mirrors:
        implicit_target = regexp_replace(
            implicit_target,
            rf"^http://(?:{'|'.join(map(re.escape, mirrors))})\.(?=[^/.]+\.)",
            "http://",
        )
    urls = (
        pages.select("address")
        .union(explicit_edges.select(explode(array("src", "dst"))))
        .toDF("src")
    )
    return explicit_edges.union(urls.select("src", implicit_target))


def _match_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each `host` and `path` that matches any rule."""
    rules = rules.select(
        ascii_lower(null_to_empty("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    rules, metrics = materialize_measured(
        rules.filter("domain != '' AND verdict IS NOT NULL"),
        depth=F.max(size(split("domain", r"\."))),
        unknown=F.max(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))),
    )
    if metrics["unknown"] is not None:
        raise ValueError(
            f"A rule's verdict must be {ALLOW} or {BLOCK}, not {metrics['unknown']!r}"
        )

    suffixes = array(
        *(
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, (metrics["depth"] or 1) + 1)
        )
    )
    domain_matches = lookup(
        host_paths.withColumn("domain", explode(array_distinct(suffixes))),
        rules,
        ["domain"],
        "inner",
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule),
        col("verdict") == ALLOW,
        length("domain"),
        rule.alias("rule"),
        "verdict",
    )
    best_matches = (
        domain_matches.filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")
