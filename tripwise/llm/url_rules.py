"""Filtering URLs by lists of allowed and blocked sites.

A rule names a host and a beginning of the path; it fits that host, all of its
subdomains, and every path that begins so. Each URL has a few possible rules: its
host and the domains above it, each with the beginnings of its path. A blocked
Bloom filter of the listed rules lets through only those that may be listed. They
meet the list in an exact hash join, which removes false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bloom import add_hits, block_count, build_filter
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """What follows the first ``://``, in lower case (A to Z only); else empty."""
    host = F.regexp_extract(url, URL_PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def possible_rules(lengths: list[int]) -> Column:
    """All rules with paths of the given lengths that would fit host and path."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has host, path (from its ``/`` on) and verdict. The longest fitting
    rule decides, of equally long ones that with the longer host; if it is listed
    with both verdicts, the page is blocked. Without a rule, ``rule`` is NULL and
    the verdict is ``default``. A NULL url has an empty host and path.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    listed = (rules.groupBy(F.concat("host", "path").alias("rule"))
              .agg(F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("host_length"),
                   F.max(F.length("path")).alias("path_length")))
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())   # at most one for each length
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    if not lengths:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    blocks = block_count(listed.count())
    asked = parsed.select("host", "path", F.explode(possible_rules(lengths)).alias("rule"))
    hits = (add_hits(asked, "rule", blocks, build_filter(listed, "rule", blocks), "may_be_listed")
            .where("may_be_listed").drop("may_be_listed"))
    # Pages with the same host and path share their rule, so a frequent URL is decided once. The
    # checkpoint puts this into a stage of its own, so that Spark can split such a URL in the join.
    decided = (hits.join(listed, "rule").groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best")).checkpoint())
    return parsed.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the site rules allow."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
