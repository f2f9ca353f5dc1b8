"""Relational tables over JDBC: parallel range reads, pushed-down day filters, replace all or single days.

Reads split on a numeric column into ``num_partitions`` ranges that executors
fetch in parallel. Spark's range reader puts NULLs of the split column into
the first range, so every row is read exactly once. Filters on the stored
timestamp column are pushed into the database's WHERE clause.

Single days are replaced in one transaction: executors first write the new
rows to a table of their own, then the database itself deletes the old ones
and takes the new ones over. A run that fails before that leaves the old rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions.scope import Scope


def write_replace(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  truncate: bool = False) -> None:
    """Replace a database table with the batch; no index column is written."""
    (df.write.mode("overwrite").option("truncate", str(truncate).lower())
     .jdbc(url, table, properties=properties or {}))


def write_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append the batch to a database table."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


@contextmanager
def transaction(spark: SparkSession, url: str, properties: dict | None = None) -> Iterator:
    """A connection of the session's JVM whose statements take effect together or, after an error, not at all."""
    jvm, own = spark._jvm, dict(properties or {})
    settings = jvm.java.util.Properties()
    for key, value in own.items():
        settings.setProperty(key, value)
    if "driver" in own:  # may come with the session's packages, where the driver manager does not look
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        connection = loader.loadClass(own["driver"]).newInstance().connect(url, settings)
    else:
        connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def replace_days(df: DataFrame, url: str, table: str, time_column: str, properties: dict | None = None) -> None:
    """Replace the UTC days that ``df`` has rows for, that of rows without a time included.

    Other days stay, so a batch without rows changes nothing. The table is created if need be.
    """
    spark, loaded = df.sparkSession, f"{table}_load_{uuid.uuid4().hex[:8]}"
    write_append(df.limit(0), url, table, properties)
    try:
        write_replace(df, url, loaded, properties)
        new = spark.read.jdbc(url, loaded, properties=properties or {})
        # One row for each day of the calendar at most.
        days = [r[0] for r in new.select(F.to_date(time_column)).distinct().collect()]
        with transaction(spark, url, properties) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            names = [f"{quote}{c}{quote}" for c in (time_column, *df.columns)]
            for day in days:
                if day is None:
                    delete = connection.prepareStatement(f"DELETE FROM {table} WHERE {names[0]} IS NULL")
                else:
                    delete = connection.prepareStatement(f"DELETE FROM {table} WHERE {names[0]} >= ? AND {names[0]} < ?")
                    for i in (0, 1):
                        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=i)
                        delete.setTimestamp(i + 1, spark._jvm.java.sql.Timestamp(int(start.timestamp()) * 1000))
                delete.executeUpdate()
            columns = ", ".join(names[1:])
            connection.createStatement().executeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {loaded}")
    finally:
        drop_if_there(spark, url, loaded, properties)


def drop_if_there(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> None:
    """Drop a table that this module made, if it got that far."""
    with transaction(spark, url, properties) as connection:
        found = connection.getMetaData().getTables(None, None, "%", None)
        while found.next():
            if found.getString("TABLE_NAME").lower() == table.lower():
                connection.createStatement().executeUpdate(f"DROP TABLE {table}")
                return


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple[int, int]:
    """Min and max of a numeric column, computed inside the database."""
    q = f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}) bounds'
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    lo, hi = row[0], row[1]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_table(spark: SparkSession, url: str, table: str, split_column: str | None = None,
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read every row of a database table, in parallel ranges of ``split_column``."""
    props = properties or {}
    if split_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = column_bounds(spark, url, table, split_column, props)
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lo, upperBound=max(hi, lo + 1),
        numPartitions=num_partitions, properties=props,
    )


def read_scope(spark: SparkSession, url: str, table: str, time_column: str, scope: Scope,
               split_column: str | None = None, num_partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Read the rows of a scope; both time bounds reach the database as filters."""
    df = read_table(spark, url, table, split_column, num_partitions, properties)
    if scope.is_full:
        return df
    return df.where(scope.predicate(F.col(time_column)))


def read_day(spark: SparkSession, url: str, table: str, time_column: str,
             day: dt.date | str, **kwargs) -> DataFrame:
    """Read one UTC day of a database table, filtered in the database."""
    return read_scope(spark, url, table, time_column, Scope.day(day), **kwargs)
