"""Approximate answers and samples that stay cheap at any size.

* distinct receipts: HyperLogLog++ sketches (``approx_count_distinct``),
  merged per store and month;
* receipt value quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy products: exact per-product line counts. The product list bounds the
  number of keys, so each task emits at most one partial count per product
  and the final counts cost no more than any frequency sketch would;
* receipt sample: a seeded hash of (store, receipt) decides membership, so a
  receipt is kept or dropped whole, independently, with no shuffle, and the
  same seed always selects the same receipts.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.times import year_month
from roastery.operators.baskets import receipt_values
from roastery.session import checkpoint_root

# Hash values are mapped to [0, 1) with this many buckets.
SAMPLE_BUCKETS = 1 << 30


def approx_distinct_receipts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct receipts per store id and UTC month (HLL++, ~1% error)."""
    return fact.groupBy("store_id", year_month("transaction_date").alias("year_month")).agg(
        F.approx_count_distinct("transaction_id", rsd).cast("long").alias("receipts_est")
    )


def approx_receipt_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt value per store id."""
    values = receipt_values(fact)
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = values.groupBy("store_id").agg(q.alias("q"))
    return out.select(
        "store_id",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sale lines, with their line counts.

    The per-product counts (one row per product) are checkpointed into the
    shared checkpoint folder, so the sales are counted once; their sum is the
    total number of lines, and the threshold is then compared in integers.
    """
    checkpoint_root(fact.sparkSession)
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("lines_est")).first()[0] or 0
    scale = 10**9
    need = F.lit(decimal.Decimal(int(round(share * scale)) * total)).cast("decimal(38,0)")
    keep = F.col("lines_est").cast("decimal(38,0)") * F.lit(scale) >= need
    return counts.where(keep).select("product_id", F.col("lines_est").cast("long"))


def sample_receipts(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each store's receipts, each kept whole, seeded."""
    bucket = F.pmod(F.xxhash64("store_id", "transaction_id", F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return fact.where(bucket < F.lit(int(fraction * SAMPLE_BUCKETS)))
