"""Which files loads write: lists only when they changed, few files per day, compressed extracts."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal
from roastery.schemas import RAW_TABLES
from roastery.sources.tables import write_partitioned


def raw(spark, days):
    at = [dt.datetime(2024, 3, d, 9) for d in days]
    rows = {"outlets": [(1, "Old Town", "01-01-2024 00:00:00")],
            "menu": [(7, "a", "b", "c", Decimal("2.00"), "02-01-2024 00:00:00"), (8, "a", "b", "d", Decimal("3.00"), "03-01-2024 00:00:00")],
            "receipts": [(i, t.strftime("%d-%m-%Y %H:%M:%S"), 1, 7, 2, t) for i, t in enumerate(at)],
            "reviews": [(1, "Ana", 4.0, t.strftime("%d-%m-%Y %H:%M:%S"), t) for t in at]}
    return {name: spark.createDataFrame(r, RAW_TABLES[name].schema) for name, r in rows.items()}


def test_days_of_a_list_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.createDataFrame([(i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 30)) for i in range(90)], "id long, t timestamp")
    assert write_partitioned(rows, scratch_dir, "t", layout="spread") == 90
    files = glob.glob(f"{scratch_dir}/*/*.parquet")
    assert len(files) == 30 and len({f.split("part-")[1][:5] for f in files}) > 1
