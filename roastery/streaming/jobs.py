"""Streaming loads and aggregates over landing folders of raw file drops.

Raw sales and reviews arrive as files dropped into a landing folder. Each
job reads the folder as a file stream, so every file is taken exactly once
whatever the event times inside it (late rows included), and keeps its
progress in a checkpoint folder: a stopped job restarts where it left off,
neither losing nor repeating rows, and a run with nothing new adds nothing.

* ``ingest_stream`` and ``fact_stream`` append typed rows to a Parquet file
  sink (the sink's commit log makes its content exactly-once).
* ``resent_lines_stream`` does so without the copies of lines that are sent again.
* ``revenue_by_hour_stream``, ``units_by_product_stream`` and
  ``rating_by_store_stream`` keep running aggregates in the state store and
  emit updated rows each micro-batch into a changelog table, one folder per
  batch id, overwritten if the batch is replayed; ``latest_by_key`` reads the
  current value of every key from it, and ``compact_changelog`` folds it into
  a snapshot so later reads only scan the batches after it. No watermark is set, so rows landing
  any number of days late still update their window: the state holds one row
  per key (store × hour, product, store), which grows with the calendar and
  the store and product lists, never with the number of sales.

Jobs run with ``trigger(availableNow=True)`` by default: they process what
has landed, in bounded micro-batches, and stop. Pass ``processing_time`` to
run continuously instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastery.functions.times import parse_time
from roastery.operators import models
from roastery.schemas import EVENT_DATE, RAW_TABLES
from roastery.session import checkpoint_root, use_utc


def landing_stream(spark: SparkSession, landing: str, table: str,
                   max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the raw rows of ``table`` dropped under ``landing``, oldest files first."""
    use_utc(spark)
    reader = spark.readStream.schema(RAW_TABLES[table].schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    return reader.load(landing)


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


STATE = "spark.sql.streaming.stateStore"
ON_DISK = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on the executors' disks, with a bounded part in memory.

    A stream takes its settings over when it starts, so the session gets its own
    back at once. One that restarts goes on with the kind of state that it has.
    """
    before = {key: spark.conf.get(key, None) for key in ON_DISK}
    for key, value in ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def ingest_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Load every landed sales line once into a typed Parquet table, unfiltered."""
    rows = landing_stream(spark, landing, "receipts", max_files_per_trigger)
    typed = rows.select(
        "transaction_id",
        parse_time("transaction_date").alias("transaction_ts"),
        "store_id",
        "product_id",
        "transaction_qty",
        "landed_at",
    )
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, processing_time).start(sink), wait)


def resent_lines_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, horizon: str = "7 days",
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Load every distinct sales line once, leaving out copies sent again within ``horizon``.

    Lines are copies if all but their landing time is equal (NULL equals
    NULL). The horizon runs from the time at which the stream first reads a
    line, so no line is ever too late to be loaded, however old it is, and
    the state holds only the lines read within the horizon. It lies on disk, as
    these may be more than fit into memory.
    """
    rows = landing_stream(spark, landing, "receipts", max_files_per_trigger).drop("landed_at")
    lines = (rows.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", horizon)
             .dropDuplicatesWithinWatermark(rows.columns).drop("read_at"))
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        query = _trigger(writer, processing_time).start(sink)
    return _run(query, wait)


def fact_stream(spark: SparkSession, landing: str, menu: DataFrame, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None,
                processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Clean and price each landed sales line into the day-partitioned sales fact.

    The menu is a static table joined to every micro-batch; late lines land in
    their own event day's partition.
    """
    rows = landing_stream(spark, landing, "receipts", max_files_per_trigger)
    fact = models.fact_sales(rows, menu).withColumn(EVENT_DATE, F.to_date("transaction_date"))
    writer = (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(EVENT_DATE)
    )
    return _run(_trigger(writer, processing_time).start(sink), wait)


def _changelog_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites its own folder, so each batch lands once.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _aggregate_stream(agg: DataFrame, changelog: str, checkpoint: str,
                      processing_time: str | None, wait: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_batch(changelog))
    )
    return _run(_trigger(writer, processing_time).start(), wait)


def revenue_by_hour_stream(spark: SparkSession, landing: str, menu: DataFrame, changelog: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None,
                           wait: bool = True) -> StreamingQuery:
    """Lines and revenue per store and one-hour event-time window, updated by late rows."""
    rows = landing_stream(spark, landing, "receipts", max_files_per_trigger)
    fact = models.fact_sales(rows, menu)
    agg = fact.groupBy("store_id", F.window("transaction_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    out = agg.select(
        "store_id",
        F.col("window.start").alias("window_start"),
        "lines",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return _aggregate_stream(out, changelog, checkpoint, processing_time, wait)


def units_by_product_stream(spark: SparkSession, landing: str, menu: DataFrame, changelog: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            processing_time: str | None = None,
                            wait: bool = True) -> StreamingQuery:
    """Running units and lines per product over the priced sales fact."""
    rows = landing_stream(spark, landing, "receipts", max_files_per_trigger)
    fact = models.fact_sales(rows, menu)
    out = fact.groupBy("product_id").agg(
        F.sum("transaction_qty").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    return _aggregate_stream(out, changelog, checkpoint, processing_time, wait)


def rating_by_store_stream(spark: SparkSession, landing: str, changelog: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None,
                           wait: bool = True) -> StreamingQuery:
    """Running count and mean rating per store id over cleaned reviews."""
    rows = landing_stream(spark, landing, "reviews", max_files_per_trigger)
    ratings = models.dim_rating(rows)
    out = ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    return _aggregate_stream(out, changelog, checkpoint, processing_time, wait)


def latest_by_key(spark: SparkSession, changelog: str, keys: list[str], values: list[str],
                  snapshot: str | None = None, with_batch: bool = False) -> DataFrame:
    """The current value of every key: its row from the latest batch that updated it.

    A partial aggregate (``max_by`` over the batch id), so a key updated in
    many batches is reduced inside each task before the shuffle. With a
    ``snapshot`` written by ``compact_changelog``, only the batches after it
    are read (partition pruning on ``batch_id``) and merged with it.
    """
    log = spark.read.parquet(changelog).select(*keys, *values, "batch_id")
    if snapshot is not None and _exists(spark, snapshot):
        snap = spark.read.parquet(snapshot)
        upto = snap.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = log.where(F.col("batch_id") > F.lit(upto))
        log = log.unionByName(snap.select(*keys, *values, "batch_id"))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v")
    )
    cols = [F.col(f"v.{c}").alias(c) for c in values]
    if with_batch:
        cols.append(F.col("v.batch_id").alias("batch_id"))
    return latest.select(*keys, *cols)


def compact_changelog(spark: SparkSession, changelog: str, snapshot: str, keys: list[str],
                      values: list[str]) -> int:
    """Fold the changelog into a snapshot of the latest row per key; return its rows.

    The merged result is checkpointed into the shared checkpoint folder
    before it replaces the snapshot it was partly read from. Batch folders
    are left in place for the operator's retention policy to remove.
    """
    checkpoint_root(spark)
    merged = latest_by_key(spark, changelog, keys, values, snapshot, with_batch=True)
    stable = merged.checkpoint(eager=True)
    stable.write.mode("overwrite").parquet(snapshot)
    return stable.count()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:  # no table there yet
        return False
