"""Streams that meet an existing target with a new checkpoint, and late rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loadwright.plans.org_documents import is_one_object
from loadwright.streaming.jobs import ranked_upsert, stream_append, stream_hourly_counts_job


def test_new_checkpoint_adds_to_the_target(spark, ws):
    base = ws.path("append")
    schema = spark.createDataFrame([(1,)], "id long").schema
    for run in range(3):
        spark.createDataFrame([(run,)], schema).write.parquet(f"{base}/landing{run}")
        out = stream_append(
            spark, f"{base}/landing{run}", schema, f"{base}/out", f"{base}/checkpoint{run}", staging_table=ws.table("staged"), log_table=ws.table("log")
        )
        assert sorted(r.id for r in out.collect()) == list(range(run + 1))
        assert spark.table(ws.table("staged")).count() == run + 1


def test_restart_repeats_nothing(spark, ws):
    base = ws.path("restart")
    schema = spark.createDataFrame([(1,)], "id long").schema
    spark.createDataFrame([(1,), (2,)], schema).write.parquet(f"{base}/landing")
    for _ in range(2):
        out = stream_append(spark, f"{base}/landing", schema, f"{base}/out", f"{base}/checkpoint")
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_upsert_skips_only_repeated_epochs(spark, ws):
    table = ws.table("latest")
    rows = lambda v: spark.createDataFrame([(1, v)], "key long, version long")
    ranked_upsert(rows(1), table, "key", ["version"], 5)
    ranked_upsert(rows(9), table, "key", ["version"], 5)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 1)]
    ranked_upsert(rows(2), table, "key", ["version"], 6)
    spark.catalog.refreshTable(table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 2)]


def test_rows_after_a_future_one_still_count(spark, ws):
    base = ws.path("hourly")
    schema = "source string, amount decimal(13,2), dispensed_at timestamp"
    day = dt.datetime(2025, 3, 1, 10)
    for part, at in enumerate((day + dt.timedelta(days=90), day)):
        spark.createDataFrame([("north", Decimal("2.50"), at)], schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        out = stream_hourly_counts_job(
            spark, f"{base}/landing", spark.createDataFrame([], schema).schema, f"{base}/out", f"{base}/checkpoint", ws.table("hourly")
        )
        assert out.agg(F.sum("rows")).first()[0] == part + 1
    assert out.count() == 2


def test_text_after_an_object_is_not_a_document(spark):
    # made-up bodies
    bodies = {'{"a":1}': True, '{"a":{"b":[1]}} \n': True, "{}": True, '{"a":1}{"b":2}': False, '{"a":1} junk}': False, '{"company":"a"},"x":{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1}]}': False, '{"a":1}}': False, '{"a":1': False, "[1]": False}
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.one for r in frame.withColumn("one", is_one_object("body")).collect()} == bodies
