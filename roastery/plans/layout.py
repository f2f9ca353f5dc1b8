"""Where each layer of the warehouse lives, and the operational store.

A ``Warehouse`` is one root folder (any Hadoop-compatible URI) holding the
operational tables, the CSV extracts, the staging tables, the star schema,
the marts and the load audit. The operational store is Parquet under the
same root by default, or a relational database reached over JDBC.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from roastery.functions.scope import Scope
from roastery.schemas import LISTS, RAW_TABLES, TableSpec
from roastery.sources import jdbc
from roastery.sources.tables import replace_present_days, write_partitioned


def operational_schema(spec: TableSpec) -> StructType:
    """A raw table's schema with its time column stored as a UTC timestamp."""
    fields = []
    for name, dtype in spec.columns:
        fields.append(StructField(name, TimestampType() if name == spec.time_col else dtype, True))
    return StructType(fields)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def operational(self, table: str) -> str:
        return f"{self.root}/operational/{table}"

    def extract(self, table: str, day: dt.date | None = None) -> str:
        name = table if day is None else f"{table}-{day.isoformat()}"
        return f"{self.root}/extract/{name}.csv"

    def staging(self, table: str) -> str:
        return f"{self.root}/staging/stg_{table}"

    def star(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def mart(self, table: str) -> str:
        return f"{self.root}/marts/{table}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


@dataclass(frozen=True)
class OperationalStore:
    """The operational tables: Parquet folders, or a JDBC database when ``url`` is set."""

    warehouse: Warehouse
    url: str | None = None
    properties: dict = field(default_factory=dict)
    split_column: dict = field(default_factory=dict)
    num_partitions: int = 8

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """``overwrite``, ``append``, or ``replace_days``: the days that ``df`` has rows for."""
        if self.url:
            if mode == "replace_days":
                jdbc.replace_days(df, self.url, table, RAW_TABLES[table].time_col, self.properties)
            elif mode == "overwrite":
                jdbc.write_replace(df, self.url, table, self.properties)
            else:
                jdbc.write_append(df, self.url, table, self.properties)
            return
        path, time_col = self.warehouse.operational(table), RAW_TABLES[table].time_col
        if mode == "replace_days":
            replace_present_days(df, path, time_col)
        else:
            write_partitioned(df, path, time_col, "replace" if mode == "overwrite" else mode,
                              layout="spread" if table in LISTS else "balanced")

    def read(self, spark: SparkSession, spec: TableSpec, scope: Scope) -> DataFrame:
        """Read a table's rows in scope; the filter is evaluated at the source."""
        if self.url:
            return jdbc.read_scope(
                spark, self.url, spec.name, spec.time_col, scope,
                split_column=self.split_column.get(spec.name),
                num_partitions=self.num_partitions, properties=self.properties,
            )
        df = spark.read.schema(operational_schema(spec)).parquet(
            self.warehouse.operational(spec.name)
        ).select(*spec.names)
        return df.where(scope.predicate(spec.time_col)) if not scope.is_full else df
