"""Url rules, carried on to other hosts over the link graph.

Rules judge the pages they fit. Hosts whose pages are mostly allowed are trusted
seeds and hosts whose pages are mostly blocked are distrusted ones; a rule for
one section of a host says nothing about the rest. Trust flows along links (a
trusted host links to good ones); distrust flows against them (who links to
a blocked host is suspect). Both are personalised PageRanks over host edges,
and a host whose distrust clearly outweighs its trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Share of rank that follows links; the rest returns to the seeds.
DAMPING = 0.85
#: Ranks have settled once none changes by more than this share of what each host
#: would get if all were seeds.
SETTLED = 0.01
#: How far distrust must outweigh trust for a host to be blocked.
MARGIN = 2.0

#: Targets of links with a host of their own.
LINK = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path prefix, to verdict) that fits."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        best = F.when(fits, F.lit(rule)).otherwise(best)
    return best


def host_edges(pages: DataFrame) -> DataFrame:
    """(a, b, share): of the links from host ``a`` to others, the share to ``b``,
    and ``back``, of the links into ``b``, the share from ``a``."""
    target = F.explode(F.regexp_extract_all(F.coalesce(F.col("html"), F.lit("")), F.lit(LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("a"), target.alias("url"))
    links = links.select("a", host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))).alias("b"))
    edges = stored(links.where("a <> '' and b <> '' and a <> b").groupBy("a", "b").agg(F.count("*").cast("double").alias("n")))
    out = edges.groupBy("a").agg(F.sum("n").alias("sent"))
    into = edges.groupBy("b").agg(F.sum("n").alias("got"))
    return edges.join(out, "a").join(into, "b").select("a", "b", (F.col("n") / F.col("sent")).alias("share"), (F.col("n") / F.col("got")).alias("back"))


def propagate(edges: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of every host from ``seeds(host, trust, distrust)``.

    ``edges`` is as ``host_edges`` returns it. Each seed column sums to 1 or is
    all 0; hosts that neither reaches are left out or have 0. Every round shrinks
    the changes by ``DAMPING``, so they fall below ``settled`` at any size.
    """
    edges = stored(edges)
    seeds = stored(seeds.select("host", "trust", "distrust"))
    if edges.isEmpty():
        return seeds
    ranks, change, least = seeds, 1.0, settled * (1 - DAMPING) / seeds.count()
    while change > least:
        forth = edges.join(ranks, edges["a"] == ranks["host"]).select(
            F.col("b").alias("host"), (DAMPING * F.col("share") * F.col("trust")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        back = edges.join(ranks, edges["b"] == ranks["host"]).select(
            F.col("a").alias("host"), F.lit(0.0).alias("trust"), (DAMPING * F.col("back") * F.col("distrust")).alias("distrust")
        )
        home = seeds.select("host", *[((1 - DAMPING) * F.col(c)).alias(c) for c in ("trust", "distrust")])
        before, ranks = ranks, stored(
            home.unionAll(forth).unionAll(back).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        )
        both = ranks.unionAll(before.select("host", -F.col("trust"), -F.col("distrust"))).groupBy("host")
        moved = both.agg(F.greatest(F.abs(F.sum("trust")), F.abs(F.sum("distrust"))).alias("moved"))
        change = moved.agg(F.max("moved")).first()[0]
    return ranks


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row of ``pages(page_id, url, html, ...)``.

    ``rules`` maps a host and path prefix, like ``example.org/en/``, to allow or
    block; it also fits subdomains, and the longest rule wins. Returns page_id,
    host, path, rule, verdict, trust and distrust. A null url or one without
    ``://`` has an empty host, which no rule fits and which is allowed.
    """
    split = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    judged = judged.withColumn("verdict", verdict)
    hosts = stored(
        judged.where("host <> ''").groupBy("host")
        .agg(*[(F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)) > 0.5).cast("double").alias(n) for v, n in (("allow", "trust"), ("block", "distrust"))])
    )
    sums = hosts.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"), F.count("*").alias("hosts")).first()
    share = lambda c: F.col(c) / F.lit(max(sums[c] or 0.0, 1e-300))
    seeds = hosts.select("host", share("trust").alias("trust"), share("distrust").alias("distrust"))
    ranks = propagate(host_edges(split), seeds)
    # Half of what a host would get if all were seeds is what it is trusted with unseen.
    unseen = 0.5 * (1 - DAMPING) / max(sums["hosts"] or 0, 1)
    bad = F.coalesce(F.col("distrust") > MARGIN * (F.col("trust") + unseen), F.lit(False))
    return judged.drop("html").join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
