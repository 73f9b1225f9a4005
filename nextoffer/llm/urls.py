"""Allow and block rules for URLs, carried over to their aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextoffer.operators.graph import connected_components


Rule = tuple[str, str, str]  # allow or block, host, start of the path

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(after, F.length(host) + 1), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), -len(rule[1]), rule))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    text = F.coalesce(*[F.when(fit, F.lit(h + p)) for fit, (_, h, p) in zip(fits, ordered, strict=True)], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(fit, F.lit(v)) for fit, (v, _, _) in zip(fits, ordered, strict=True)], F.lit(None).cast("string"))
    return text, verdict


def address(url: Column) -> Column:
    """A URL as the server sees it: without its fragment."""
    return F.regexp_extract(url, r"(?s)^[^#]*", 0)


def declared_links(pages: DataFrame) -> DataFrame:
    """Absolute canonical-link and refresh targets in the pages' HTML: ``source, target``."""
    targets = F.array(*[F.regexp_extract("html", p, 1) for p in (CANONICAL, REFRESH)])
    return pages.select(F.col("url").alias("source"), F.explode(targets).alias("target")).where("source is not null and target like '%://%'")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Verdict on every page's URL: ``page_id, host, path, rule, verdict``.

    The longest rule that fits a URL decides. A URL without a rule shares the
    fate of its aliases: ``links`` (``source, target``) are redirects and
    canonical links, URLs joined by them are one address, and if a rule blocks
    any of them, those without a rule are blocked too. An explicit allow
    always stands, whatever happens to aliases. All else is allowed.

    Null and malformed URLs have an empty host and path and are allowed;
    links with a null end are ignored; repeated pages are judged each; empty
    tables are fine.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = (
        pages.select("page_id", F.col("url").cast("string").alias("url"))
        .withColumns({"host": host, "path": path})
        .withColumns({"rule": rule, "own": verdict, "address": address(F.col("url"))})
    )
    aliases = connected_components(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
    node_host, node_path = host_and_path(F.col("node"))
    _, node_verdict = longest_rule(F.col("host"), F.col("path"), rules)
    blocked = (
        aliases.withColumns({"host": node_host, "path": node_path}).where(node_verdict == "block").select("component").distinct()
    )
    tainted = aliases.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    return judged.join(tainted, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "inherited", F.lit("allow")).alias("verdict")
    )
