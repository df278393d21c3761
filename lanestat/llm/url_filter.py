"""Block or allow pages by rules for hosts and paths, aliases included.

A page often has several addresses: redirects lead from one to another, and pages
name a canonical one.  Addresses that such links join, however many steps apart,
form one group (connected components over all links).  A rule that blocks one
address of a group blocks those that no rule speaks of, unless another rule allows
an address of the same group.

Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from lanestat.llm.blocks import cut_lineage
from lanestat.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
HOST_PARTS = 32
RULES = "host string, path string, verdict string"
# Query parameters that only tell where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(?:utm_[^=&]*|gclid|fbclid)(?:=[^&]*)?(?:&|$)"

_HEAD_TAGS = r"(?is)<(?:link|meta)\b[^>]*>"
_ATTRIBUTE = r"""(?is)\s%s\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
_REFRESH_TARGET = r"""(?is)^[^;,]*[;,]\s*url\s*=\s*['"]?([^'"]*)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to the path; '' if nothing does."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for the spellings of an address; null without a host.

    The scheme, the fragment, a leading ``www.`` or ``m.``, tracking parameters and
    a slash at the end make no difference.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/$", ""), F.regexp_replace(query, "[?&]$", "")))


def declared_links(html: Column) -> Column:
    """Targets of canonical links and refresh redirects in a page's head."""
    head = F.regexp_replace(F.split(html, r"(?i)<body\b", 2)[0], r"(?is)<!--.*?-->|<script\b.*?</script\s*>", "")
    value = lambda tag, name: F.trim(F.regexp_replace(F.regexp_extract(tag, _ATTRIBUTE % name, 1), r"""^["']|["']$""", ""))
    canonical = lambda tag: F.array_contains(F.split(F.lower(value(tag, "rel")), r"\s+"), "canonical")
    target = lambda tag: F.when(canonical(tag), value(tag, "href")).when(
        F.lower(value(tag, "http-equiv")) == "refresh", F.regexp_extract(value(tag, "content"), _REFRESH_TARGET, 1))
    found = F.transform(F.regexp_extract_all(head, F.lit(_HEAD_TAGS), F.lit(0)),
                        lambda tag: F.regexp_replace(target(tag), "(?i)&amp;", "&"))
    return F.filter(found, lambda link: link.isNotNull() & (link != ""))


def resolve(link: Column, url: Column) -> Column:
    """The full address of a link that stands on the page ``url``."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled``, the longest rule that fits ``host`` and ``path``
    and its verdict; null if none does.

    Hosts are looked up once each, under their own name and every domain above it.
    Of equally long rules one that allows wins.
    """
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), (F.col("verdict") == ALLOW).alias("allows"),
                    F.concat("host", "path").alias("rule"), F.col("path").alias("start"), "verdict")
    of_domain = rules.groupBy(F.col("host").alias("domain")).agg(F.collect_set(rule).alias("rules"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (urls.select("host").distinct().withColumn("domain", F.explode(domains)).join(of_domain, "domain")
               .groupBy("host").agg(F.flatten(F.collect_list("rules")).alias("_rules")))
    longest = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["start"])))
    # One host may hold a third of all pages: its pages are dealt to several tasks.
    dealt = urls.withColumn("_part", F.pmod(F.xxhash64(*urls.columns), F.lit(HOST_PARTS)))
    fitting = fitting.withColumn("_part", F.explode(F.expr(f"sequence(0L, {HOST_PARTS - 1}L)")))
    return (dealt.join(fitting, ["host", "_part"], "left").withColumn("_rule", longest)
            .withColumns({"rule": F.col("_rule.rule"), "ruled": F.col("_rule.verdict")}).drop("_rules", "_rule", "_part"))


def judge_pages(pages: DataFrame, rules: DataFrame | Iterable[tuple[str, str, str]], redirects: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str | None = "html") -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict, decided_by``.

    ``rules`` holds ``host, path, verdict``: a rule fits its host and all subdomains
    if the page's path starts with the rule's, and the longest one wins.
    ``redirects`` holds ``source, target`` addresses, in addition to the links that
    the pages declare themselves.  ``decided_by`` is 'rule', 'alias' or 'default';
    by default a page is allowed.

    Each row is judged for itself, whatever ids repeat or are null.  A null address
    or one without ``://`` has an empty host and path, and no aliases.  An empty
    table gives an empty result.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), RULES)
    links = declared_links(F.col(html_col)) if html_col else F.array().cast("array<string>")
    # Only addresses go on from here; the texts are read once.
    known = cut_lineage(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), links.alias("links")))
    steps = known.select(F.col("url").alias("source"), F.explode("links").alias("link")).select(
        "source", resolve(F.col("link"), F.col("source")).alias("target"))
    if redirects is not None:
        steps = steps.unionByName(redirects.select("source", "target"))
    named = lambda df: df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "address": address(F.col("url"))})
    judged = cut_lineage(apply_rules(named(known.select("page_id", "url")), rules))
    ends = apply_rules(named(steps.select(F.explode(F.array("source", "target")).alias("url")).distinct()), rules)

    groups = connected_components(steps.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
                                  .where("a is not null and b is not null"))
    groups = groups.withColumnRenamed("id", "address")
    # An address without links is a group of its own: other spellings of it may be ruled.
    ruled = (judged.select("address", "ruled").unionByName(ends.select("address", "ruled"))
             .where("address is not null and ruled is not null").distinct().join(groups, "address", "left")
             .groupBy(F.coalesce("component", "address").alias("group"))
             .agg(F.when(F.bool_or(F.col("ruled") == ALLOW), ALLOW).otherwise(BLOCK).alias("shared")))
    member = judged.join(groups, "address", "left").withColumn("group", F.coalesce("component", "address"))
    return member.join(ruled, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "shared", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("ruled").isNotNull(), "rule").when(F.col("shared").isNotNull(), "alias").otherwise("default").alias("decided_by"))
