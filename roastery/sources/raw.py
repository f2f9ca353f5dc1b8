"""Raw input tables: one dataset per table under a root folder.

Tables are Parquet (``<root>/<name>.parquet``), headered CSV
(``<root>/<name>.csv``, a file or a folder of parts) or those of a database,
whose JDBC address is then the root. Columns are selected
by name and cast to the declared types, so extra columns are dropped at the
scan (column pruning) and a reordered file still binds correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.schemas import RAW_TABLES, TableSpec
from roastery.sources.csv import read_csv
from roastery.sources.jdbc import read_table
from roastery.session import use_utc


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name, cast to their declared types."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in spec.columns])


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
             properties: dict | None = None) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared types.

    ``fmt="csv"`` reads ``<root>/<name>.csv`` by header name; time columns
    stay text, to be parsed day first like any other raw input.
    ``fmt="database"`` reads the table ``name`` in parallel ranges of its first
    column, with the connection ``properties``; a stored timestamp stays one.
    """
    use_utc(spark)
    spec = RAW_TABLES[name]
    if fmt == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{name}.csv", spec)
    if fmt == "database":
        rows = read_table(spark, root, name, split_column=spec.names[0], properties=properties)
        return rows.select([F.col(n).cast(rows.schema[n].dataType if n == spec.time_col else t).alias(n)
                            for n, t in spec.columns])
    if fmt != "parquet":
        raise ValueError("fmt must be 'parquet', 'csv' or 'database'")
    return typed(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), spec)


class RawTables:
    """Lazy access to the four raw tables under one root folder or in one database."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", properties: dict | None = None):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.properties = properties

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt, self.properties)

    @property
    def outlets(self) -> DataFrame:
        return self["outlets"]

    @property
    def menu(self) -> DataFrame:
        return self["menu"]

    @property
    def receipts(self) -> DataFrame:
        return self["receipts"]

    @property
    def reviews(self) -> DataFrame:
        return self["reviews"]
