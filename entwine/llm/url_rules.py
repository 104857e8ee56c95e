"""Block and allow rules for urls, extended to other addresses of the same page."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.llm.components import connected_components
from entwine.llm.exact_duplicates import ascii_lower
from entwine.session import stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


class Rule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; it holds for ``host``, its subdomains and paths from ``path`` on."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """The url without its scheme, fragment and ``utm_`` tracking parameters, which servers redirect away or ignore."""
    query = F.coalesce(F.regexp_extract(url, ADDRESS, 3), F.lit(""))
    kept = F.array_join(F.filter(F.split(F.substring(query, 2, 1 << 30), "&"),
                                 lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.concat(F.lit("://"), host_of(url), path_of(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null; of equally long ones, ``allow`` wins."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict, r.host))
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ranked):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(fitting)
    return fitting


def declared_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of every canonical link and refresh redirect in a page's html."""
    tags = F.expr(r"regexp_extract_all(html, '(?i)<(?:link|meta)\\b[^<>]*+>', 0)")
    tag = F.col("tag")
    canonical = tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b")
    refresh = tag.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b")
    target = F.when(canonical, F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)) \
        .when(refresh, F.regexp_extract(tag, r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    found = pages.select("url", F.explode(tags).alias("tag")).select("url", target.alias("target")).where("target != ''")
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    return found.select("url", F.when(F.col("target").contains("://"), F.col("target"))
                        .when(F.col("target").startswith("//"), F.concat(scheme, "target"))
                        .when(F.col("target").startswith("/"), F.concat(site, "target")).alias("target")).dropna()


def judge_urls(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A url's own rule decides. Without one, the url shares the fate of its aliases: addresses joined by
    redirects (``redirects``: ``url``, ``target``), by canonical or refresh links in ``html``, or equal but for
    scheme, fragment and tracking parameters. An alias that a rule allows lets all of them pass; otherwise
    one that a rule blocks blocks them. All else is allowed.

    Other columns are not read. A null url, or one without ``://``, has an empty host and path, no
    aliases, and is allowed. Repeated pages are judged each; relative targets that do not begin with
    ``/`` are ignored. ``rules`` is evaluated in full for every url and meant for hundreds of entries.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    plain = F.concat(F.lit("://"), ascii_lower(F.regexp_extract("url", ADDRESS, 1)),
                     F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1))
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b")).unionByName(
        pages.where(F.col("url").contains("://")).select(plain.alias("a"), address_of(F.col("url")).alias("b")))
    aliases = connected_components(edges)
    decided = aliases.withColumn("own", best_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    blocked = decided.groupBy("component").agg(F.min("own").alias("verdict")).where("verdict = 'block'")
    blocked = stored(aliases.join(blocked, "component").select(F.col("node").alias("address")), "blocked-addresses")

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                          F.when(url.contains("://"), address_of(url)).alias("address"))
    judged = judged.withColumn("own", best_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked.withColumn("by_alias", F.lit("block")), "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict"))
