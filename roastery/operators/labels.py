"""Store labels that are spellings of one another, and one clean spelling for each location.

Two labels match if they are equal but for letter case and spaces, or if both
are long enough, hold the same digits, and differ by one character. Instead of
comparing all pairs, each label is listed with every character left out in
turn. Labels that differ in one place share such an entry for that
place, and one with a character more has the other among its entries, so plain
equi-joins find every match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.session import run_folder

SHORTEST = 5  # characters of a label that may be misspelt


def spelling(label: str | Column) -> Column:
    """A label in lower case, without spaces at its ends and with single spaces inside."""
    return F.regexp_replace(F.trim(F.lower(label)), " +", " ")


def similar_labels(labels: DataFrame) -> DataFrame:
    """Links (a, b) that join all matching ones of the distinct ``labels`` (label), some through others."""
    long = labels.where(F.length("label") >= SHORTEST).withColumn("digits", F.regexp_replace("label", "[^0-9]", ""))
    without = F.transform(F.sequence(F.lit(1), F.length("label")), lambda i: F.struct(
        i.alias("i"), F.concat(F.substring("label", F.lit(1), i - 1), F.substring("label", i + 1, F.length("label"))).alias("rest")))
    entries = long.withColumn("entry", F.explode(without)).select("label", "digits", "entry.i", "entry.rest")
    # All labels with one entry for one place match each other: each is linked to the first.
    first = entries.groupBy("i", "rest", "digits").agg(F.min("label").alias("b"), F.count("*").alias("n")).where("n > 1")
    replaced = entries.join(first, ["i", "rest", "digits"]).select(F.col("label").alias("a"), "b")
    shorter = long.select(F.col("label").alias("b"), F.col("label").alias("rest"), "digits")
    added = entries.join(shorter, ["rest", "digits"]).select(F.col("label").alias("a"), "b")
    return replaced.unionByName(added).where("a <> b").distinct()


def grouped(links: DataFrame) -> DataFrame:
    """(label, first): the first label that each linked one reaches.

    Every round a label takes the first one known to its neighbours, and then
    what that one has reached, so chains shorten quickly.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = run_folder(spark, "labels")
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = kept(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    now = kept(both.select(F.col("a").alias("label")).distinct().withColumn("first", F.col("label")))
    while True:
        near = (both.join(now, both["b"] == now["label"]).groupBy("a").agg(F.min("first").alias("near"))
                .withColumnRenamed("a", "label"))
        step = now.join(near, "label").select("label", F.col("first").alias("before"), F.least("first", "near").alias("first"))
        ahead = step.select(F.col("label").alias("first"), F.col("first").alias("further"))
        then = kept(step.join(ahead, "first").select("label", "before", F.least("first", "further").alias("first")))
        if then.where("before <> first").isEmpty():
            return then.select("label", "first")
        now = then.select("label", "first")


def clean_locations(stores: DataFrame) -> DataFrame:
    """Per distinct store_location: occurrences, and clean_location, the most frequent spelling of its group.

    Of equally frequent ones the first in code point order is taken.
    """
    exact = (stores.where("store_location is not null").groupBy("store_location").agg(F.count("*").alias("occurrences"))
             .withColumn("label", spelling("store_location")))
    groups = grouped(similar_labels(exact.select("label").distinct()))
    placed = exact.join(groups, "label", "left").withColumn("place", F.coalesce("first", "label"))
    best = placed.groupBy("place").agg(F.min(F.struct(-F.col("occurrences"), "store_location")).alias("best"))
    return placed.join(best, "place").select("store_location", "occurrences", F.col("best.store_location").alias("clean_location"))
