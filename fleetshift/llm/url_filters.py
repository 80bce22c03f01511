"""Which pages to allow, by rules for hosts and by the links between hosts.

Rules decide where they fit.  For all other pages the host's standing counts:
trust spreads along links from hosts with allowed pages, since good hosts link
to good ones, and distrust spreads against them from hosts with blocked pages,
since bad ones get their links from bad ones.  Both are PageRanks that always
start again at their seeds.

Everything is declared with built-in functions.  Ranks are written every few
steps, so a lost executor repeats those few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift import session
from fleetshift.llm.batches import stored

STEPS, DAMPING = 20, 0.85
STEPS_AT_ONCE = 5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A table of rules, each a verdict and a host with a path, such as ``("block", "example.com/ads/")``."""
    rows = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules))
    return spark.range(1).select(F.inline(rows))


def page_links(pages: DataFrame) -> DataFrame:
    """Links in the pages' ``html`` that name a host: ``url`` of the page and ``link``."""
    return pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link")).select(
        "url", F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")).alias("link"))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``: those for it or for a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    split = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("domain"),
                         F.regexp_extract("rule", "^[^/]*(.*)", 1).alias("start"))
    return (hosts.select("host", F.explode(above).alias("domain")).join(split, "domain").groupBy("host")
            .agg(F.collect_set(F.struct(F.length("rule").alias("size"), "verdict", "rule", "start")).alias("rules")))


def propagate(links: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: ranks that add up to 1 at most over all hosts.

    ``links`` holds ``source``, ``target`` and ``n``; ``seeds`` holds ``host``, ``trust``
    and ``distrust``.  What a host without links holds is not passed on.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    ways = ways.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                         F.col("source").alias("to"), "n"))
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    ways = stored(ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")),
                  f"{folder}/ways")
    kinds = F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("rank")) for k in ("trust", "distrust"))))
    start = seeds.select("host", kinds).where("rank > 0")
    total = start.groupBy("kind").agg(F.sum("rank").alias("all"))
    start = stored(start.join(total, "kind").select("kind", "host", (F.col("rank") / F.col("all")).alias("rank")),
                   f"{folder}/start")
    restart = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks = start
    for step in range(1, STEPS + 1):
        passed = (ranks.join(ways, ["kind", "host"])
                  .select("kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank")))
        ranks = passed.unionByName(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_AT_ONCE == 0:
            ranks = stored(ranks, f"{folder}/{step}")
    of = {k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*of.values())


def judge_urls(pages: DataFrame, rules: DataFrame, more_links: DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    ``pages`` holds ``page_id``, ``url`` and ``html``; other columns are ignored.  A
    rule fits its host and all hosts below, if the path starts with the rule's;
    the longest that fits decides, and of equal ones ``block``.  Otherwise a host is
    blocked if distrust makes up more than ``threshold`` of its rank.  Hosts that
    neither reaches are allowed, and so are pages without a host.  Repeated pages
    are each judged.  ``more_links`` adds links found elsewhere, as ``url`` and ``link``.
    A host's links to itself don't count.
    """
    spark = session.prepare(pages.sparkSession)
    folder = session.work_path(spark, "url_filters")
    parts = [url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")]
    located = pages.select("page_id", *parts)
    fitting = rules_of_hosts(located.select("host").distinct(), rules)
    # Blocking sorts after allowing, so it wins among rules of one length.
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["start"])))
    ruled = located.join(fitting, "host", "left").select(
        "page_id", "host", "path", F.struct(best["size"], best["verdict"], best["rule"]).alias("best"))
    ruled = stored(ruled.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                                F.col("best.verdict").alias("ruled")), f"{folder}/ruled")

    share = {"trust": "allow", "distrust": "block"}
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        *(F.avg(F.when(F.col("ruled") == v, 1.0).otherwise(0.0)).alias(k) for k, v in share.items()))
    found = page_links(pages)
    links = found if more_links is None else found.unionByName(more_links.select("url", "link"))
    links = links.select(url_host(F.col("url")).alias("source"), url_host(F.col("link")).alias("target"))
    links = links.where("source <> target AND source <> '' AND target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))
    standing = propagate(links, seeds, folder)
    # Rounded, because sums of fractions differ in their last digits with the order of rows.
    bad = F.round(F.col("distrust") - threshold * (F.col("trust") + F.col("distrust")), 12) > 0
    return ruled.join(standing, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        *(F.coalesce(k, F.lit(0.0)).alias(k) for k in share))
