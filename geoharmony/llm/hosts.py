"""Verdicts on web addresses from rules and from trust that spreads over links.

Rules judge the addresses they fit. What they judged seeds two rankings of all
hosts: trust follows links from hosts with allowed pages, and distrust goes
against the links to whoever points at hosts with blocked pages. A host is
blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharmony.session import materialize

ABSOLUTE_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
NUMERIC_HOST = r"^[\d.]+(:\d*)?$|^\["
LONGEST_NAME = 260  # host names have at most 253 characters; a final dot and a port may follow
DAMPING = 0.85
TOLERANCE = 0.001
STEPS = 4
LINKS_PER_TASK = 500_000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    """``A-Z`` to lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty if it is null or has no ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``length``, ``rule`` and ``verdict`` of the longest rule that fits, null if none does; of equally long ones the last in text order."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(len(rule.host + rule.path)).alias("length"), F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links ``source``, ``target`` between different hosts, from columns ``host`` and ``html``.

    Besides the links in pages, every host is linked with its parent domain in
    both directions, and so is each domain above it, with or without pages, so
    that sites without outside links aren't isolated. Numeric addresses have no
    parent domain, nor have texts too long for a host name.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), F.lit(1))).alias("target"))
    counted = linked.select("source", lower_ascii(F.col("target")).alias("target")).groupBy("source", "target").count()
    known = counted.select("source").union(counted.select("target")).union(pages.select("host")).distinct()
    named = known.where(~F.col("source").rlike(NUMERIC_HOST) & (F.length("source") <= LONGEST_NAME))
    labels = F.split("source", r"\.")
    domain = lambda level: F.array_join(F.slice(labels, level, F.size(labels)), ".")
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda level: F.struct(domain(level).alias("source"), domain(level + 1).alias("target")))
    family = named.select(F.inline(levels)).where(F.col("target").rlike(r".\..")).distinct()
    both = counted.union(family.select("source", "target", F.lit(1))).union(family.select("target", "source", F.lit(1)))
    return both.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.sum("count").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of ``trust`` along the links and of ``distrust`` against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``; both are scaled by their
    common sum, so that they stay comparable. Both rankings run together,
    ``STEPS`` links at a time. They start below their final values and only
    grow; they are done when no further host was reached and all ranks together
    grew by at most ``tolerance``, where one is the sum of all seeds. Each step
    shuffles once, between as many tasks as the number of links needs.
    """
    flows = links.select(F.lit(True).alias("good"), F.col("source").alias("host"), "target", "weight").union(links.select(F.lit(False), "target", "source", "weight"))
    leaving = flows.groupBy("good", "host").agg(F.sum("weight").alias("total"))
    flows = materialize(flows.join(leaving, ["good", "host"]).select("good", "host", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")))
    tasks = 1 + flows.count() // LINKS_PER_TASK
    flows = flows.coalesce(tasks)
    total = seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 1
    scaled = lambda name: F.col(name) / F.lit(float(total))
    start = seeds.select(F.lit(True).alias("good"), "host", scaled("trust").alias("rank")).union(seeds.select(F.lit(False), "host", scaled("distrust")))
    start = materialize(start.where("rank > 0").coalesce(tasks))
    kept = start.select("good", "host", (F.col("rank") * (1 - DAMPING)).alias("rank"))
    ranks, total, reached, settled = kept, 0.0, 0, False
    while not settled:
        for _ in range(STEPS):
            passed = ranks.join(flows, ["good", "host"]).select("good", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = passed.union(kept).groupBy("good", "host").agg(F.sum("rank").alias("rank")).coalesce(tasks)
        ranks, before = materialize(ranks), (total, reached)
        total, reached = ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)), F.count("*")).first()
        settled = reached == before[1] and total - before[0] <= tolerance
    side = lambda good: F.sum(F.when(F.col("good") == good, F.col("rank")).otherwise(0.0))
    return ranks.groupBy("host").agg(side(True).alias("trust"), side(False).alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], least_trust: float = 0.25, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Allow or block every page by its address.

    Where no rule fits, the page is allowed if trust makes up at least
    ``least_trust`` of its host's trust and distrust together. Hosts that
    neither reaches are allowed, and so are addresses without a host. One row
    per input row: the id column, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, ``trust`` and ``distrust``.
    """
    host, path = address_parts(F.col(url_column))
    judged = pages.select(F.col(id_column), host.alias("host"), path.alias("path")).withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    seed = lambda verdict: F.count(F.when(F.col("_match.verdict") == verdict, 1))
    seeds = materialize(judged.where("host != ''").groupBy("host").agg(seed("allow").alias("trust"), seed("block").alias("distrust")))
    ranks = spread(host_links(pages.select(host.alias("host"), F.col(html_column).alias("html"))), seeds)
    trusted = F.coalesce(F.col("trust") >= least_trust * (F.col("trust") + F.col("distrust")), F.lit(True))
    verdict = F.coalesce("_match.verdict", F.when(trusted, "allow").otherwise("block"))
    return judged.join(ranks, "host", "left").select(id_column, "host", "path", F.col("_match.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust")
