"""Allowing or blocking web pages by URL: fixed rules first, learned path templates elsewhere."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuepulse.session import cut_lineage

TREE_DEPTH = 4  # path segments that the tree tells apart; deeper ones share the last branch
VARIABLE_SHARE = 0.3  # a branch point with more distinct segments per page is a variable
SIMILAR_Z = 1.96  # branches whose labels differ less than this from their siblings' are merged
SMOOTHING = 5.0  # weight, in labelled pages, of the level above
WILDCARD = "*"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for a null or relative URL."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The first segments of a path, numbers and other identifiers already as wildcards."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    head = F.slice(parts, 1, TREE_DEPTH)
    return F.transform(head, lambda s: F.when(
        s.rlike(r"\d{2}|^\d+$|^[0-9a-f-]{16,}$"), F.lit(WILDCARD)).otherwise(s))


def path_templates(pages: DataFrame) -> DataFrame:
    """The template tree of every host, with a smoothed share of blocked pages per template.

    ``pages`` has host, segments (array) and blocked (1, 0, or null where no label
    is known).  Level by level, a segment becomes a wildcard if its branch point
    has too many distinct values to be a fixed choice, or if the branch's labels do
    not differ significantly from those of its siblings.  A template's share
    is smoothed towards its host's, and that towards the share of all labels.

    Returns host, segments, template and blocked_share, one row per distinct
    (host, segments).  Only counts are shuffled, summed before the shuffle.
    """
    tree = cut_lineage(pages.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labels"), F.sum("blocked").alias("bad"))
        .fillna(0, ["bad"]).withColumn("template", F.lit("")))
    for level in range(1, TREE_DEPTH + 1):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level - 1)))
        branches = tree.groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n"), F.sum("labels").alias("own"), F.sum("bad").alias("own_bad"))
        points = branches.where("segment is not null").groupBy("host", "template").agg(
            (F.count(F.lit(1)) / F.sum("n")).alias("variety"), F.count(F.lit(1)).alias("width"),
            F.sum("own").alias("all"), F.sum("own_bad").alias("all_bad"))
        rest, rest_bad = F.col("all") - F.col("own"), F.col("all_bad") - F.col("own_bad")
        pooled = F.try_divide(F.col("all_bad"), F.col("all"))
        gap = F.try_divide(F.col("own_bad"), F.col("own")) - F.try_divide(rest_bad, rest)
        spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("own"))
                                                 + F.try_divide(F.lit(1), rest)))
        similar = F.coalesce(F.abs(gap) <= SIMILAR_Z * spread, F.lit(True))  # no labels: no difference
        variable = (F.col("width") > 1) & ((F.col("variety") > VARIABLE_SHARE) | similar)
        named = branches.join(points, ["host", "template"]).where("segment is not null").select(
            "host", "template", "segment",
            F.concat("template", F.lit("/"), F.when(variable, WILDCARD).otherwise(F.col("segment"))).alias("next"))
        tree = cut_lineage(tree.join(named, ["host", "template", "segment"], "left")
                           .withColumn("template", F.coalesce("next", "template")).drop("segment", "next"))
    total = tree.agg(F.sum("bad").alias("all_bad"), F.sum("labels").alias("all")).select(
        ((F.coalesce("all_bad", F.lit(0)) + 1) / (F.coalesce("all", F.lit(0)) + 2)).alias("share"))
    prior = F.lit(total.first()["share"])
    smooth = lambda above: (F.sum("bad") + SMOOTHING * above) / (F.sum("labels") + SMOOTHING)
    hosts = tree.groupBy("host").agg(smooth(prior).alias("host_share"))
    shares = (tree.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum("labels").alias("labels"))
              .join(hosts, "host").select("host", "template", (
                  (F.col("bad") + SMOOTHING * F.col("host_share"))
                  / (F.col("labels") + SMOOTHING)).alias("blocked_share")))
    return tree.select("host", "segments", "template").join(shares, ["host", "template"])


def filter_urls(pages: DataFrame, rules: list[Rule], max_blocked: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` per page.

    A page that a rule fits gets that rule's verdict and serves as a label for the
    path templates.  Every other page is blocked if its template's smoothed share
    of blocked labels is above ``max_blocked``.  Pages without a usable URL share
    the empty host and path; repeated pages each get a row.
    """
    host, path = url_parts(F.col("url"))
    ruled = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
             .withColumn("segments", _segments(F.col("path")))
             .withColumn("blocked", (F.col("found.verdict") == "block").cast("long")))
    learned = path_templates(ruled.select("host", "segments", "blocked"))
    return ruled.join(learned, ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked_share") > max_blocked, "block").otherwise("allow"))
        .alias("verdict"), "template", "blocked_share")
