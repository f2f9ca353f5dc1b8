"""Headered CSV snapshots that round-trip text, NULLs, decimals and microseconds.

Spark's CSV defaults lose data: they trim strings, cut timestamps to
milliseconds and escape quotes with a backslash. These options keep every
value: untrimmed text, RFC-4180 quote doubling, timestamps with six fraction
digits and their UTC offset, NULL as an empty field. Files are read by
header name, never by position, and cast to the declared types, so
reordered or extra columns still bind correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from roastery.schemas import TableSpec
from roastery.sources.tables import new_observation, observed_rows

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": "",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> int:
    """Write ``df`` as a headered CSV folder at ``path``, replacing it; return rows.

    An empty frame still produces a header-only file. ``gzip`` makes files of
    about a sixth of the size, each of which is read by one task.
    """
    obs = new_observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    options = WRITE_OPTIONS | {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    counted.write.mode("overwrite").options(**options).csv(path)
    return observed_rows(obs, df.count)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headered CSV folder with every column as text, names from the header."""
    reader = spark.read.options(**READ_OPTIONS).option("inferSchema", "false")
    return reader.option("multiLine", str(multiline).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = False) -> DataFrame:
    """Read a headered CSV folder by header name and cast to ``spec``'s types.

    Columns missing from the file come back as NULL; extra ones are dropped.
    Timestamps are parsed with the snapshot's own format (offset included).
    """
    text = read_csv_text(spark, path, multiline)
    present = set(text.columns)
    cols = []
    for name, dtype in spec.columns:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif dtype.simpleString() == "timestamp":
            c = F.col(name)
            # The cast reads the snapshot's format too, many times faster than a pattern.
            parsed = F.coalesce(
                c.try_cast("timestamp"), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
            )
            cols.append(F.when(c.isNotNull(), parsed).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return text.select(*cols)


def infer_csv_schema(spark: SparkSession, path: str) -> StructType:
    """Infer column types from all values of a headered CSV, widening int to bigint."""
    inferred = (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", "1.0")
        .csv(path)
        .schema
    )
    fields = []
    for f in inferred.fields:
        dtype = LongType() if isinstance(f.dataType, IntegerType) else f.dataType
        fields.append(type(f)(f.name, dtype, f.nullable))
    return StructType(fields)


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column in file order: ``column_name`` and ``data_type``."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")
