"""Ingest raw files into the operational tables.

Each raw table is read by header name with its declared types, null tokens
become NULL in text columns, and the time text is parsed day first into UTC
timestamps (lenient: unparseable text becomes NULL). The load scope then
picks all rows or one half-open interval. A full load replaces the table;
an interval load appends. An empty in-scope batch writes nothing, so the
table it would have replaced survives. A missing input fails the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roastery.functions.nulls import NULL_TOKENS, null_if_token
from roastery.functions.scope import Scope
from roastery.functions.times import is_unparseable
from roastery.operators.models import event_time
from roastery.plans.concurrent import run_all
from roastery.plans.layout import OperationalStore
from roastery.schemas import RAW_TABLES, TableSpec
from roastery.sources.tables import new_observation, observed_rows

SUMMARY = "table_name string, rows_read bigint, rows_in_scope bigint, rows_written bigint"


def typed_operational(raw: DataFrame, spec: TableSpec,
                      null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Raw rows with null tokens removed from text and the time parsed, if it is text."""
    cols = []
    for name, dtype in spec.columns:
        if name == spec.time_col:
            cols.append(event_time(raw, name).alias(name))
        elif name in spec.text_cols:
            cols.append(null_if_token(name, null_tokens).alias(name))
        elif isinstance(dtype, DoubleType):  # NaN counts as missing, and most databases can't hold it
            cols.append(F.when(~F.isnan(name), F.col(name)).cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return raw.select(*cols)


class UnparseableTimeError(ValueError):
    """Raised in strict mode when a raw time text is present but cannot be parsed."""


def ingest_table(raw: DataFrame, spec: TableSpec, store: OperationalStore,
                 scope: Scope, mode: str | None = None,
                 null_tokens: tuple[str, ...] = NULL_TOKENS,
                 on_bad_time: str = "null") -> tuple[int, int, int]:
    """Load one raw table; return (rows read, rows in scope, rows written).

    ``on_bad_time="null"`` (the default) loads unparseable time text as NULL;
    ``"fail"`` refuses the whole batch before anything is written.
    """
    mode = mode or ("overwrite" if scope.is_full else "append")
    if on_bad_time not in ("null", "fail"):
        raise ValueError("on_bad_time must be 'null' or 'fail'")
    if on_bad_time == "fail" and not raw.where(is_unparseable(spec.time_col)).isEmpty():
        raise UnparseableTimeError(f"{spec.name}.{spec.time_col} holds unparseable time text")

    def in_scope(df: DataFrame) -> DataFrame:
        typed = typed_operational(df, spec, null_tokens)
        return typed if scope.is_full else typed.where(scope.predicate(spec.time_col))

    if in_scope(raw).isEmpty():
        # Nothing in scope: keep the existing table untouched; count what was read.
        return raw.count(), 0, 0
    read_obs, scope_obs = new_observation(), new_observation()
    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    batch = in_scope(counted).observe(scope_obs, F.count(F.lit(1)).alias("rows"))
    store.write(batch, spec.name, mode)
    written = observed_rows(scope_obs, in_scope(raw).count)
    return observed_rows(read_obs, raw.count), written, written


def ingest(spark: SparkSession, sources: dict[str, DataFrame], store: OperationalStore,
           scope: Scope = Scope.full(), mode: str | None = None,
           null_tokens: tuple[str, ...] = NULL_TOKENS, on_bad_time: str = "null") -> DataFrame:
    """Ingest every source table; one summary row per table.

    ``null_tokens`` lists the text values read as missing (exact match);
    ``on_bad_time`` is ``"null"`` (lenient) or ``"fail"`` (strict).
    """
    jobs = {
        name: (lambda raw=raw, name=name: ingest_table(raw, RAW_TABLES[name], store, scope,
                                                        mode, null_tokens, on_bad_time))
        for name, raw in sources.items()
    }
    rows = [(name, *counts) for name, counts in run_all(jobs)]
    return spark.createDataFrame(rows, SUMMARY)


def rows_by_day(spark: SparkSession, store: OperationalStore, tables: list[str]) -> DataFrame:
    """Rows of each operational table by the UTC day of their time, NULL for those without one."""
    parts = []
    for name in tables:
        spec = RAW_TABLES[name]
        day = F.to_date(spec.time_col).alias("event_date")
        parts.append(store.read(spark, spec, Scope.full()).groupBy(day).agg(F.count("*").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "event_date", "rows"))
    return reduce(DataFrame.unionByName, parts)
