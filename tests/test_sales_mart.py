"""The sales mart over several runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.operators.loads import quoted, replace_partitions
from loadwright.plans import sales_mart

DAY = dt.datetime(2025, 3, 1)
FEED = "id long, source string, amount double"
STATUS = "dispense_id long, status string, updated_at timestamp"


def _log(spark, ws):
    rows = spark.table(f"{ws.database}.load_history").select("run", "table_name", "mode", "added_rows", "total_rows").collect()
    return sorted(tuple(r) for r in rows)


def _feed(spark, *rows):
    return spark.createDataFrame(list(rows), FEED)


def test_later_runs_extend_the_tables(spark, ws):
    statuses = spark.createDataFrame([(1, "filled", DAY), (1, "shipped", DAY), (9, "filled", DAY)], STATUS)
    first = _feed(spark, (1, " North ", 1.0), (1, "north", 1.0), (None, "north", 2.0), (3, None, 3.0))
    assert sales_mart.refresh_mart(first, statuses, ws.database) == 1
    assert _log(spark, ws) == [(1, "dispense_stg_north", "append", 3, 3), (1, "sales_fact", "replace", 5, 5), (1, "status_stg", "append", 3, 3)]
    # a new vendor with an unusual name, a new column, and no statuses
    second = _feed(spark, (1, "Café & Co", 4.0), (1, "north", 1.0)).withColumn("note", F.lit("new"))
    assert sales_mart.refresh_mart(second, statuses.where("false"), ws.database) == 2
    assert _log(spark, ws)[3:] == [
        (2, "dispense_stg_café & co", "append", 1, 1), (2, "dispense_stg_north", "append", 1, 4), (2, "sales_fact", "replace", 9, 9)
    ]
    north = spark.table(f"{ws.database}.dispense_stg_north")
    assert sorted(north.groupBy("run", "note").count().collect()) == [(1, None, 3), (2, "new", 1)]
    fact = spark.table(f"{ws.database}.sales_fact")
    assert fact.where("status = 'shipped'").count() == 4 and "run" not in fact.columns


def test_stopped_run_is_repeated(spark, ws, monkeypatch):
    feed, statuses = _feed(spark, (1, "north", 1.0), (2, "south", 1.0)), spark.createDataFrame([(1, "filled", DAY)], STATUS)
    sales_mart.refresh_mart(feed, statuses, ws.database)
    wanted = _log(spark, ws)
    with monkeypatch.context() as patched:
        patched.setattr(sales_mart, "build_fact", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            sales_mart.refresh_mart(feed, statuses, ws.database)
    assert sales_mart.refresh_mart(feed, statuses, ws.database) == 2
    assert _log(spark, ws) == wanted + [
        (2, "dispense_stg_north", "append", 1, 2), (2, "dispense_stg_south", "append", 1, 2), (2, "sales_fact", "replace", 6, 6), (2, "status_stg", "append", 1, 2)
    ]


def test_nothing_delivered(spark, ws):
    statuses = spark.createDataFrame([], STATUS)
    sales_mart.refresh_mart(_feed(spark).where("false"), statuses, ws.database)
    assert _log(spark, ws) == [(1, "sales_fact", "replace", 0, 0)]


def test_other_partitions_keep_their_files(spark, ws):
    table = ws.table("by_day")
    files = lambda day: {f for f in spark.table(quoted(table)).inputFiles() if f"day={day}/" in f}
    rows = lambda *r: spark.createDataFrame(list(r), "id int, day string")
    replace_partitions(rows((1, "a"), (2, "b")), table, ["day"])
    before = files("a")
    replace_partitions(rows((3, "b"), (4, "c")), table, ["day"])
    assert files("a") == before
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (3, "b"), (4, "c")]
