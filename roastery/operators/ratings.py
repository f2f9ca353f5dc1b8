"""Rating analyses over the rating table: distribution and monthly trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.times import year_month


def rating_distribution(dim_rating: DataFrame) -> DataFrame:
    """How many ratings of each star value each store id received, and their share.

    The share's denominator is a window over a store's few star values, not
    over its ratings, so it stays small whatever the store's volume.
    """
    counts = dim_rating.groupBy("store_id", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy("store_id"))
    return counts.select(
        "store_id", "rating", "ratings", (F.col("ratings") / total).cast("double").alias("share")
    )


def rating_trend_by_store(dim_rating: DataFrame) -> DataFrame:
    """Monthly mean rating per store id and its change from the calendar month before."""
    rated = dim_rating.where(F.col("store_id").isNotNull() & F.col("created_at").isNotNull())
    monthly = rated.groupBy("store_id", year_month("created_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    w = Window.partitionBy("store_id").orderBy("year_month")
    prev_month = F.date_format(
        F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), -1), "yyyy-MM"
    )
    change = F.when(
        F.lag("year_month").over(w) == prev_month,
        F.col("avg_rating") - F.lag("avg_rating").over(w),
    )
    return monthly.select("store_id", "year_month", "ratings", "avg_rating", change.alias("change"))


def repeat_reviewers(dim_rating: DataFrame) -> DataFrame:
    """Reviewers (store and exact first name) with two reviews or more; re-sent reviews count once."""
    reviews = dim_rating.where("store_id is not null").distinct()
    return reviews.groupBy("store_id", "first_name").agg(
        F.count("*").alias("reviews"), F.min("rating").alias("lowest"), F.max("rating").alias("highest"),
        (F.max("rating") - F.min("rating")).alias("spread")).where("reviews > 1")
