"""Day loads into a database that can be repeated, and a warehouse fed from one."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from roastery.functions.scope import Scope
from roastery.plans import ingest
from roastery.plans.layout import OperationalStore, Warehouse
from roastery.schemas import RAW_TABLES
from roastery.sources import jdbc

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SALES = "transaction_id long, transaction_date string, store_id long, product_id long, transaction_qty long, landed_at timestamp"


@pytest.fixture
def url():
    return f"jdbc:derby:memory:days{uuid.uuid4().hex[:8]};create=true"


def lines(spark, *rows):
    return spark.createDataFrame([(i, t, 1, 1, 1, dt.datetime(2024, 3, 9)) for i, t in rows], SALES)


def test_repeating_a_day_neither_loses_nor_doubles_rows(spark, scratch_dir, url, monkeypatch):
    store = OperationalStore(Warehouse(scratch_dir), url, DERBY)

    def stored():
        found = store.read(spark, RAW_TABLES["receipts"], Scope.full()).select("transaction_id", F.to_date("transaction_date"))
        return Counter((i, d and d.day) for i, d in found.collect())

    def load(day, *rows):
        ingest.ingest(spark, {"receipts": lines(spark, *rows)}, store, Scope.day(dt.date(2024, 3, day)), "replace_days")

    ingest.ingest(spark, {"receipts": lines(spark, (1, "04-03-2024 23:59:59"), (2, "05-03-2024 00:00:00"), (3, "06-03-2024 00:00:00"),
                                            (4, "yesterday"))}, store)
    kept = Counter({(1, 4): 1, (3, 6): 1, (4, None): 1})
    new = [(5, "05-03-2024 00:00:00"), (6, "05-03-2024 23:59:59"), (6, "05-03-2024 23:59:59"), (7, "06-03-2024 08:00:00")]
    for _ in range(2):
        load(5, *new)
        assert stored() == kept + Counter({(5, 5): 1, (6, 5): 2})
    load(7, *new)  # a day without rows
    assert stored() == kept + Counter({(5, 5): 1, (6, 5): 2})

    whole = jdbc.transaction

    def broken(*args):
        monkeypatch.setattr(jdbc, "transaction", whole)
        raise ConnectionError("made up for the test")

    monkeypatch.setattr(jdbc, "transaction", broken)
    with pytest.raises(ConnectionError):
        load(5, (8, "05-03-2024 10:00:00"))
    assert stored() == kept + Counter({(5, 5): 1, (6, 5): 2})
    with jdbc.transaction(spark, url, DERBY) as connection:
        tables = connection.getMetaData().getTables(None, "APP", "%", None)
        names = []
        while tables.next():
            names.append(tables.getString("TABLE_NAME"))
    assert names == ["RECEIPTS"]


def test_statements_of_a_failed_transaction_have_no_effect(spark, url):
    jdbc.write_replace(spark.range(3), url, "numbers", DERBY)
    with pytest.raises(RuntimeError), jdbc.transaction(spark, url, DERBY) as connection:
        connection.createStatement().executeUpdate("DELETE FROM numbers")
        raise RuntimeError("made up for the test")
    assert jdbc.read_table(spark, url, "numbers", properties=DERBY).count() == 3
