"""A small invented coffee-shop dataset that pins the edge cases of the models and marts."""

from __future__ import annotations

import decimal

from pyspark.sql import SparkSession

from roastery.schemas import MENU, OUTLETS, RECEIPTS, REVIEWS

D = decimal.Decimal

OUTLETS_ROWS = [
    (1, "North", "10-01-2024 08:00:00"),
    (2, "North", "05-02-2024 09:00:00"),   # shares a label with store 1
    (3, "South", "20-01-2024 10:00:00"),   # its only sale has no price
    (4, None, "01-01-2024 00:00:00"),      # rejected: no location
    (5, "West", None),                     # no activity; kept by a full load
]
MENU_ROWS = [
    (10, "Drink", "Hot", "Alpha", D("2.50"), "01-01-2024 00:00:00"),
    (11, "Drink", "Hot", "Beta", D("2.55"), "05-02-2024 00:00:00"),   # mean 2.525 is a tie
    (12, "NA", "Cold", "Gamma", D("4.00"), "01-01-2024 00:00:00"),    # token category: rejected
    (13, "Food", "Baked", "Delta", None, "01-01-2024 00:00:00"),      # no price
]
RECEIPTS_ROWS = [
    (1, "31-01-2024 23:59:59", 1, 10, 2),   # month end
    (2, "05-02-2024 00:00:00", 2, 11, 3),   # first second of the day
    (3, "05-02-2024 23:59:59", 1, 12, 1),   # last second of the day
    (4, "06-02-2024 00:00:00", 3, 13, 5),   # next midnight is out of the day
    (5, "05-02-2024 12:00:00", 4, 10, 1),   # rejected store
    (6, "05-02-2024 12:00:00", 1, 99, 1),   # unknown product
    (7, "05-02-2024 12:00:00", 1, 10, None),  # no quantity
]
REVIEWS_ROWS = [
    (1, "a", 5.0, "05-02-2024 10:00:00"),
    (1, "b", 4.0, "01-03-2024 10:00:00"),
    (2, "c", 4.0, "02-03-2024 10:00:00"),
    (3, "null", 1.0, "05-02-2024 10:00:00"),   # token name: rejected
    (3, "d", float("nan"), "05-02-2024 10:00:00"),  # NaN score: rejected
    (3, "e", 2.0, "10-02-2024 10:00:00"),
    (9, "f", 3.0, "05-02-2024 10:00:00"),      # unknown store
]


def golden_tables(spark: SparkSession) -> dict:
    import datetime as dt

    landed = dt.datetime(2024, 2, 6, 1, 0, 0)
    return {
        "outlets": spark.createDataFrame(OUTLETS_ROWS, OUTLETS.schema),
        "menu": spark.createDataFrame(MENU_ROWS, MENU.schema),
        "receipts": spark.createDataFrame([r + (landed,) for r in RECEIPTS_ROWS], RECEIPTS.schema),
        "reviews": spark.createDataFrame([r + (landed,) for r in REVIEWS_ROWS], REVIEWS.schema),
    }
