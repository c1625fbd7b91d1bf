"""Allow and block rules for URLs, matched by hashed expressions.

A rule names a host, which also covers its subdomains, and the start of a path.
Each URL is expanded into all pairs of a host suffix and a path prefix that
ends in a slash. The pairs meet the rules in an equi-join on a short prefix of
their SHA-256 digests; full digests and the rest of the path then confirm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or
    ``#``; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder).cast("binary"), 256)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _slashes(path: str) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, verdict``. Of all rules that fit, the one with
    the longest host and path together wins, then the longer host, then
    ``block``. Where none fits, ``rule`` is null and the verdict is ``default``.
    Null and malformed URLs have an empty host and path.
    """
    keyed = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"), _digest(F.col("host"), _folder(F.col("path"))).alias("rule_digest")
    ).where("rule_digest is not null").distinct()
    keyed = keyed.withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # No rule has more labels or folders than these, so longer expansions
    # could not meet one.
    labels, folders = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)), F.coalesce(F.max(_slashes("path")), F.lit(0))
    ).first()

    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Each distinct host and path is judged once, however many pages share it.
    urls = parsed.select("host", "path").distinct().withColumn("folder", _folder(F.col("path")))
    urls = urls.withColumn("folders", _slashes("folder"))
    suffixes = F.expr(f"transform(sequence(1, {max(labels, 1)}), n -> substring_index(host, '.', -n))")
    # Up to the n-th slash, or to the last one where there are fewer.
    prefixes = F.expr(f"transform(sequence(0, {folders}), n -> substring_index(folder, '/', n) || if(n = 0 or n > folders, '', '/'))")
    expanded = urls.select("host", "path", F.explode(F.array_distinct(suffixes)).alias("suffix"), F.array_distinct(prefixes).alias("prefixes"))
    expanded = expanded.select("host", "path", F.explode("prefixes").alias("prefix"), "suffix").withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
    met = expanded.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)).join(keyed, "short")
    fits = met.where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    precedence = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block", "rule_host", "rule_path", "rule_verdict")
    best = fits.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    best = best.select("host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    return parsed.join(best, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

