"""Allow or block pages by URL, resolving aliases through redirects and canonical links."""

import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.llm.components import connected_components, with_component
from holdshort.operators.joins import Lookup, salted_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_LINK_OR_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL has no `://`."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL to its lowercased host, path and query; null if it has no host."""
    host, query = F.nullif(extract_host(url), F.lit("")), _extract_url_part(
        url, "://[^?#]*([^#]*)"
    )
    return F.concat(
        host, F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")), query
    )


def extract_alias_targets(html: Column | str) -> Column:
    """Extract the unresolved targets of canonical links and meta refresh redirects from HTML."""

    def get_attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(
            tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
        )
        return F.trim(F.btrim(value, F.lit("\"'")))

    def extract_target(tag: Column) -> Column:
        is_canonical = get_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
        is_refresh = F.lower(get_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = F.regexp_extract(
            get_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        return F.when(is_canonical, get_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = F.regexp_extract_all(html, F.lit(_LINK_OR_META_TAG_PATTERN), 1)
    return F.filter(F.transform(tags, extract_target), lambda url: url != "")


def _resolve_urls(sources: pa.Array, targets: pa.Array) -> pa.Array:
    def resolve(source: str, target: str) -> str | None:
        try:
            return urljoin(source, target)
        except ValueError:
            return None

    return pa.array(map(resolve, sources.to_pylist(), targets.to_pylist()), pa.string())


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, rule, verdict) for each distinct `url` that matches a rule.

    A rule (verdict, host, path) matches URLs on its host or any subdomain by path prefix. The
    longest match wins, and allow beats block on ties. A null path is treated as empty, and rules
    with no host or an unknown verdict are ignored. Matching uses equi-joins on host suffix and
    path prefix, so it scales to any number of rules, even for a single host.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("suffix"),
        F.expr("nvl(path, '') AS prefix"),
        "verdict",
    )
    rule_lookup = Lookup.of(rules.distinct())
    lengths = rule_lookup.view(
        lambda df: df.selectExpr("suffix", "length(prefix) AS n").distinct()
    )
    max_depth = (
        rule_lookup.table.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )

    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    parsed = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    by_suffix = parsed.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    candidates = lengths.attach(by_suffix, ["suffix"], "url", "inner")
    candidates = candidates.select("url", "suffix", F.left("path", "n").alias("prefix"))
    matched = rule_lookup.attach(candidates, ["suffix", "prefix"], "url", "inner")
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    return (
        matched.withColumn("rule", F.concat("suffix", "prefix"))
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Assign an allow or block verdict to each (page_id, url, html) row.

    URLs are aliases if they are connected by canonical links, meta refresh tags or `redirects`
    (source, target), in either direction and including through URLs absent from `pages`. A URL
    that matches a rule takes its verdict, so an explicit allow overrides an inherited block. Any
    other URL inherits a block from its aliases, unless `allow_covers_aliases` is set and an alias
    is explicitly allowed.

    Returns page_id, url, host, path, rule, verdict, alias_group (the group's minimum normalized
    URL) and blocked_via (the minimum blocked alias, if the block is inherited). A URL that is null
    or has no host is allowed and has no aliases. Null or empty HTML declares no aliases, and long
    HTML is not truncated. Duplicate rows are preserved, extra columns are ignored, and empty input
    gives empty output.
    """
    parsed_pages = checkpoint(
        pages.select(
            "page_id",
            "url",
            extract_alias_targets("html").alias("targets"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    edges = checkpoint(_build_alias_edges(parsed_pages, redirects))
    components = connected_components(
        edges.select(normalize_url("source"), normalize_url("target"))
    )

    nodes = edges.select(F.explode(F.array("source", "target")).alias("url"))
    urls = checkpoint(
        parsed_pages.select("url").union(nodes).filter("url IS NOT NULL").distinct()
    )
    normalized = urls.withColumn("address", normalize_url("url"))
    url_groups = with_component(normalized, components, "address", "url").drop(
        "address"
    )
    urls_with_rules = checkpoint(
        url_groups.join(match_url_rules(urls, rules), "url", "left")
    )

    is_group_allowed = F.bool_or(F.col("verdict") == ALLOW) & F.lit(
        allow_covers_aliases
    )
    min_blocked_url = F.min(F.when(F.col("verdict") == BLOCK, F.col("url")))
    blocked_groups = (
        urls_with_rules.filter("verdict IS NOT NULL")
        .groupBy("component")
        .agg(F.when(~is_group_allowed, min_blocked_url).alias("blocked_via"))
        .filter("blocked_via IS NOT NULL")
    )
    verdicts = salted_join(
        urls_with_rules, blocked_groups, ["component"], "url", "left"
    )
    return salted_join(
        parsed_pages.drop("targets"), verdicts, ["url"], "row_no", "left"
    ).select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.expr(
            f"nvl(verdict, IF(blocked_via IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict"
        ),
        F.col("component").alias("alias_group"),
        F.expr("IF(rule IS NULL, blocked_via, NULL) AS blocked_via"),
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return (source, target) edges for all declared links and redirects, with absolute targets."""
    page_links = pages.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )
    edges = page_links.withColumn(
        "target", F.replace("target", F.lit("&amp;"), F.lit("&"))
    )
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    url_cols = map(F.make_valid_utf8, edges.columns)
    return edges.dropna().withColumn(
        "target", F.arrow_udf(_resolve_urls, "string")(*url_cols)
    )
