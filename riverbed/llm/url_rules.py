"""Allow and block rules for URLs, matched by equality of short hashes.

A rule names a host with its subdomains and the start of a path. Each URL is expanded
into the host suffixes and path prefixes that a rule could name; these are joined with
the rules on the first digits of their digests, and the full digests decide. The work
therefore grows with the URLs, not with URLs times rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for null and where ``://`` is missing."""
    before = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substr(url, F.length(before) + 4), F.lit(""))
    pattern = "^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, pattern, 1), _UPPER, _LOWER), F.regexp_extract(rest, pattern, 2)


def _digest(expression: Column) -> tuple[Column, Column]:
    digest = F.sha2(expression, 256)
    return F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"), digest.alias("digest")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's. The rule with
    the longest host and path together wins, then the longer host, then ``block``
    over ``allow``. Returns the id, ``host``, ``path``, ``rule`` (host and path of the
    rule, null where none fits) and ``verdict`` (the rule's, else ``default``).
    """
    rules = rules.where("host is not null and verdict is not null").withColumn("path", F.coalesce("path", F.lit("")))
    rules = rules.where("not contains(host, '/') and (path = '' or startswith(path, '/'))")
    named = F.concat("host", "path")
    rules = rules.select(named.alias("rule"), F.length("host").alias("host_length"), "verdict", *_digest(named), "host", "path")
    bounds = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.array_sort(F.collect_set(F.length("path"))).alias("lengths")).first()

    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    urls = urls.select("url", host.alias("host"), path.alias("path")).withColumn("labels", F.split("host", r"\."))
    count = F.size("labels")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(count, F.lit(bounds.labels or 1))),
        lambda n: F.array_join(F.slice("labels", count - n + 1, n), "."),
    )
    lengths = F.filter(F.lit(bounds.lengths or [0]), lambda n: n <= F.length("path"))
    prefixes = F.transform(lengths, lambda n: F.substr(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    expanded = urls.select("url", F.explode(expressions).alias("expression")).select("url", *_digest(F.col("expression")))
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best")
    judged = expanded.join(rules.drop("host", "path"), ["prefix", "digest"]).groupBy("url").agg(best)

    listed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).join(judged, "url", "left")
    return listed.select(
        F.col("id").alias(id_col),
        host.alias("host"),
        path.alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
