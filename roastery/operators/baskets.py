"""Basket analyses: products bought together, frequent product sets, receipt values.

A receipt is one ``transaction_id``; its basket is the set of distinct
products on its lines. Baskets are built with ``collect_set`` per receipt,
a partial aggregate whose size is bounded by the product list, never by how
many lines one receipt id carries.
"""

from __future__ import annotations

import decimal

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.session import checkpoint_root


def baskets(fact: DataFrame) -> DataFrame:
    """One row per receipt with its ascending array of distinct product ids."""
    return fact.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    )


def product_pairs(fact: DataFrame) -> DataFrame:
    """Receipts containing each unordered pair of different products (a < b).

    Pairs are generated inside each basket from its sorted item array, then
    counted with a partial aggregate; no join of the sales with themselves.
    """
    return pairs_in_baskets(baskets(fact))


def pairs_in_baskets(b: DataFrame) -> DataFrame:
    """Receipt counts of every product pair, from baskets of sorted distinct items."""
    pairs = b.select(
        F.explode(
            F.expr(
                "flatten(transform(items, (a, i) -> "
                "transform(slice(items, i + 2, size(items)), b -> named_struct('a', a, 'b', b))))"
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")
    ).agg(F.count(F.lit(1)).alias("receipts"))


def frequent_itemsets(fact: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all receipts.

    Mining is Spark ML's parallel FP-growth. It runs with a threshold a hair
    below ``min_support``; support is then checked exactly in integers, so a
    set at exactly the threshold is never lost to floating-point rounding.
    The baskets are kept (memory and disk) while they are counted and mined,
    and the small result is checkpointed into the shared checkpoint folder
    before they are released, so the sales are grouped into baskets once.
    """
    spark = fact.sparkSession
    checkpoint_root(spark)
    b = baskets(fact).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = b.count()
        model = FPGrowth(
            itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0
        ).fit(b)
        sets = model.freqItemsets.select(
            F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("receipts")
        )
        # receipts >= min_support * total, compared without floating point: scale to integers.
        scale = 10**9
        need = F.lit(decimal.Decimal(int(round(min_support * scale)) * total)).cast("decimal(38,0)")
        sets = sets.where(F.col("receipts").cast("decimal(38,0)") * F.lit(scale) >= need)
        out = sets.select("items", F.size("items").cast("int").alias("size"), "receipts")
        return out.checkpoint(eager=True)
    finally:
        b.unpersist()


def receipt_values(fact: DataFrame) -> DataFrame:
    """Value of each receipt of each store: its revenue sum, NULL revenues skipped."""
    out = fact.groupBy("store_id", "transaction_id").agg(F.sum("revenue").alias("value"))
    return out.where(F.col("value").isNotNull())


def basket_lift(fact: DataFrame) -> DataFrame:
    """Support, confidence both ways, and lift of every pair of products bought together.

    ``receipts`` is the number of receipts holding both products; confidence
    a→b is that count over the receipts holding a; lift compares the pair's
    support with what independent purchases would give (1 = no affinity).
    Pair counts, per-product receipt counts and the receipt total all come
    from one set of baskets, kept (memory and disk) while they are used; the
    result, bounded by the product list squared, is checkpointed into the
    shared checkpoint folder before the baskets are released.
    """
    checkpoint_root(fact.sparkSession)
    b = baskets(fact).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        r = F.lit(float(b.count()))
        per_product = b.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        a = per_product.select(F.col("product_id").alias("product_a"),
                               F.col("n").alias("receipts_a"))
        c = per_product.select(F.col("product_id").alias("product_b"),
                               F.col("n").alias("receipts_b"))
        out = pairs_in_baskets(b).join(a, "product_a").join(c, "product_b")
        out = out.select(
            "product_a",
            "product_b",
            "receipts",
            "receipts_a",
            "receipts_b",
            (F.col("receipts") / r).alias("support"),
            (F.col("receipts") / F.col("receipts_a")).alias("confidence_a_to_b"),
            (F.col("receipts") / F.col("receipts_b")).alias("confidence_b_to_a"),
            (F.col("receipts") * r / (F.col("receipts_a") * F.col("receipts_b"))).alias("lift"),
        )
        return out.checkpoint(eager=True)
    finally:
        b.unpersist()
