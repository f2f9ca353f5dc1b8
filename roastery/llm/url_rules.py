"""Allow and block rules on URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. Each distinct URL is expanded
into the suffixes of its host with as many labels as some rule has, combined
with the path prefixes of the lengths that rules have. Expressions and rules meet in an equi-join on a short hash
prefix; the full digest then confirms the match, and the longest matching
rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def rule_table(spark: SparkSession, rules: tuple = HOST_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def digest(host: Column, path: Column) -> Column:
    """SHA-256 of an expression; a host has no ``/``, so the two parts stay apart."""
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def prefix(full: Column) -> Column:
    """The first 32 bits of a digest."""
    return F.substring(full, 1, 8)


def labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def up_to(sizes: list[int], most: Column) -> Column:
    """An array of those of ``sizes`` that are at most ``most``."""
    return F.filter(F.from_json(F.lit(str(sorted(sizes))), "array<int>"), lambda n: n <= most)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page: page_id, host, path, rule (host and path start, or null) and verdict.

    ``rules`` has verdict, host and path. The longest matching rule wins; of
    equally long ones the one with the longer host, then ``block``. Pages
    that no rule fits, null URLs among them, get ``default``. Pages are
    judged by host and path alone, so repeated rows and ids stay.
    """
    # However many rules there are, these sets are no larger than the longest of them.
    depths, lengths = rules.agg(F.collect_set(F.size(labels(F.col("host")))), F.collect_set(F.length("path"))).first()
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Rules see no more of a path than the longest of them has.
    seen = F.substring("path", 1, max(lengths, default=0)).alias("start")
    keys = judged.select("host", seen).distinct().where("host <> ''")
    expressions = (keys.withColumn("labels", labels(F.col("host")))
                   .withColumn("depth", F.explode(up_to(depths, F.size("labels"))))
                   .withColumn("suffix", F.array_join(F.slice("labels", -F.col("depth"), F.col("depth")), "."))
                   .withColumn("n", F.explode(up_to(lengths, F.length("start"))))
                   .withColumn("full", digest(F.col("suffix"), F.expr("substring(start, 1, n)")))
                   .select("host", "start", "full", prefix(F.col("full")).alias("short")))
    hashed = (rules.withColumn("rule_full", digest(F.col("host"), F.col("path")))
              .select("rule_full", prefix(F.col("rule_full")).alias("short"),
                      F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                               F.col("verdict"), F.concat("host", "path").alias("rule")).alias("match")))
    best = (expressions.join(hashed, "short").where("full = rule_full")
            .groupBy("host", "start").agg(F.max("match").alias("match")))
    return (judged.withColumn("start", seen).join(best, ["host", "start"], "left")
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.lit(default)).alias("verdict")))
