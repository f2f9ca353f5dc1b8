"""Receipt sketches per day, and copies of sales lines left out while streaming."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter
from roastery.sources.tables import write_partitioned
from roastery.streaming import jobs

LINES = "transaction_id long, transaction_date string, store_id long, product_id long, transaction_qty long, landed_at timestamp"


def test_lines_sent_again_are_loaded_once(spark, scratch_dir):
    landing, sink = f"{scratch_dir}/landing", f"{scratch_dir}/sink"
    line, part = (1, "05/03/2024 08:00", 8, 3, 2), (None, None, 8, None, None)
    now = dt.datetime(2024, 3, 5)

    def drop(name, rows):
        spark.createDataFrame([(*r, now + dt.timedelta(days=i)) for i, r in enumerate(rows)], LINES).write.parquet(
            f"{landing}/{name}")
        return jobs.resent_lines_stream(spark, f"{landing}/*", sink, f"{scratch_dir}/checkpoint")

    def stored():
        return Counter(map(tuple, spark.read.parquet(sink).collect()))

    drop("a", [line, line, part])
    assert stored() == {line: 1, part: 1}
    other = (1, "05/03/2024 08:00", 8, 3, 1)
    drop("b", [part, other, line])
    assert stored() == {line: 1, part: 1, other: 1}
    jobs.resent_lines_stream(spark, f"{landing}/*", sink, f"{scratch_dir}/checkpoint")
    assert stored() == {line: 1, part: 1, other: 1}


def test_state_forgets_lines_beyond_the_horizon(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for i in range(3):
        rows = [(i * 10 + k, "05/03/2024", 8, 3, 1, dt.datetime(2024, 3, 5)) for k in range(10)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{landing}/{i}")
        query = jobs.resent_lines_stream(spark, f"{landing}/*", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", "1 second")
        time.sleep(2)
    assert spark.read.parquet(f"{scratch_dir}/sink").count() == 30
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 10
