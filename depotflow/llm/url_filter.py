"""URL filtering by rules, and by trust that spreads over the links between hosts.

Pages that no rule covers are judged by their host. Hosts whose pages the
rules mostly allow are trusted seeds, and hosts whose pages they mostly block
are blocked seeds. Two personalised PageRanks run side by side: trust flows
from trusted hosts to those they link to, and distrust flows from blocked
hosts back to those that link to them. A host with more distrust than trust is
blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text import ascii_lower
from depotflow.session import materialize

#: Share of its score that a host passes on.
DAMPING = 0.85
#: Scores have settled when a round changes them by no more than this in all; those of each kind sum up to 1 at most.
TOLERANCE = 1e-4
#: Distrust over trust beyond which a host is blocked.
THRESHOLD = 1.0


class UrlRule(NamedTuple):
    """Covers a host with its subdomains, for paths that start with ``path``. ``path`` starts with a slash."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


STANDARD_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[UrlRule]) -> Column:
    """(name, verdict) of the longest rule that covers columns host and path, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        covers = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(covers, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Links between hosts, (source, target), from the absolute addresses in each page's html, and from each host to its parent domain.

    A host vouches for the domain it belongs to and the domain for it, so the
    parent's links run both ways.
    """
    hrefs = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.select(url_host(F.col("url")).alias("source"), F.explode(hrefs).alias("target")).select(
        "source", ascii_lower(F.col("target")).alias("target"))
    hosts = pages.select(url_host(F.col("url")).alias("source")).distinct()
    parent = F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1)
    up = hosts.select("source", parent.alias("target")).where("target != ''").distinct()
    return linked.unionByName(up).unionByName(up.select(F.col("target").alias("source"), F.col("source").alias("target"))).where(
        "source != target and source != '' and target != ''").distinct()


def spread_trust(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """host, trust and distrust. ``seeds`` has host and verdict, ``links`` source and target.

    Rounds go on until the scores have settled and reach no further host.
    Hosts that no score reaches have no row.
    """
    forward = links.select(F.lit("allow").alias("kind"), "source", "target")
    back = links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"))
    edges = forward.unionByName(back)
    degrees = edges.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    edges = materialize(edges.join(degrees, ["kind", "source"]), "host_links")
    sizes = seeds.groupBy("verdict").agg(F.count("*").alias("seeds"))
    start = materialize(seeds.join(sizes, "verdict").select(
        F.col("verdict").alias("kind"), "host", (1 / F.col("seeds")).alias("score")), "host_seeds")
    scores, change, reached = start, 1.0, 0
    while reached or change > tolerance:
        passed = scores.join(edges, (scores.kind == edges.kind) & (scores.host == edges.source)).select(
            edges.kind, F.col("target").alias("host"), (DAMPING * F.col("score") / F.col("degree")).alias("score"))
        new = passed.unionByName(start.withColumn("score", (1 - DAMPING) * F.col("score"))).withColumn("before", F.lit(0.0))
        old = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        scores = materialize(new.unionByName(old).groupBy("kind", "host").agg(
            F.sum("score").alias("score"), F.sum("before").alias("before")), "host_scores")
        change, reached = scores.agg(F.coalesce(F.sum(F.abs(F.col("score") - F.col("before"))), F.lit(0.0)),
                                     F.count_if((F.col("before") == 0) & (F.col("score") > 0))).first()
    share = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = STANDARD_RULES, links: DataFrame | None = None,
               threshold: float = THRESHOLD) -> DataFrame:
    """For every page: page_id, host, path, rule, verdict, trust and distrust.

    ``pages`` has page_id, url and html; html may be missing where ``links`` is
    given. A page without a host, and one whose host no score reaches, is
    allowed unless a rule blocks it. Repeated pages are judged alike.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", matching_rule(rules))
    counts = judged.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    verdict = F.when(2 * F.col("allowed") > F.col("pages"), "allow").when(2 * F.col("blocked") > F.col("pages"), "block")
    seeds = counts.select("host", verdict.alias("verdict")).where("verdict is not null")
    scores = spread_trust(seeds, page_links(pages) if links is None else links)
    distrusted = F.col("distrust") > threshold * F.col("trust")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
