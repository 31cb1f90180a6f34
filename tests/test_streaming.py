"""Streaming jobs on landing folders the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loadwright.operators.versions import latest_per_key
from loadwright.plans.dispense_reports import STATUS_COLUMNS, STATUS_ORDER
from loadwright.streaming import jobs as streams

from .compare import as_multiset


def test_status_upsert_out_of_order_and_restart(spark, ws, small_dir):
    status = spark.read.parquet(f"{small_dir}/dispense_status.parquet").select(*STATUS_COLUMNS)
    landing, checkpoint, table = ws.path("landing"), ws.path("checkpoint"), ws.table("current_status")
    # newest rows arrive first: deliver four slices in descending time order, two per run
    lo, hi = status.agg(F.min(F.unix_micros("updated_at")), F.max(F.unix_micros("updated_at"))).first()
    sliced = status.withColumn("s", F.floor((F.unix_micros("updated_at") - lo) * 4 / (hi - lo + 1)))
    for k in (3, 2):
        sliced.where(F.col("s") == k).drop("s").write.parquet(f"{landing}/slice_{k}")
    streams.stream_status_upsert_job(spark, landing, status.schema, table, checkpoint, files_per_batch=1)
    for k in (1, 0):
        sliced.where(F.col("s") == k).drop("s").write.parquet(f"{landing}/slice_{k}")
    got = streams.stream_status_upsert_job(spark, landing, status.schema, table, checkpoint, files_per_batch=1)
    keyed = latest_per_key(status.where(F.col("dispense_id").isNotNull()), ["dispense_id"], STATUS_ORDER)
    expected = keyed.unionByName(status.where(F.col("dispense_id").isNull()))
    assert as_multiset(got.select(*STATUS_COLUMNS).collect()) == as_multiset(expected.collect())


def test_hourly_counts_keep_rows_weeks_late(spark, ws):
    schema = "source string, amount decimal(13,2), dispensed_at timestamp, received_at timestamp"
    day = dt.datetime(2025, 3, 1, 10, 30)
    # made-up deliveries: a row for March 1, then one dispensed 59 days before its arrival
    first = [("ravenrx", Decimal("10.00"), day, day)]
    late = [(" RavenRx", Decimal("5.00"), day - dt.timedelta(days=59), day + dt.timedelta(hours=1))]
    landing, checkpoint, out = ws.path("landing"), ws.path("checkpoint"), ws.path("hourly")
    spark.createDataFrame(first, schema).write.parquet(f"{landing}/a")
    streams.stream_hourly_counts_job(spark, landing, spark.createDataFrame(first, schema).schema, out, checkpoint, ws.table("hourly"))
    spark.createDataFrame(late, schema).write.parquet(f"{landing}/b")
    got = streams.stream_hourly_counts_job(spark, landing, spark.createDataFrame(first, schema).schema, out, checkpoint, ws.table("hourly"))
    rows = sorted((r.hour_start, r.vendor, r.rows, int(r.total_amount)) for r in got.collect())
    assert rows == [
        (dt.datetime(2025, 1, 1, 10), "ravenrx", 1, 5),
        (dt.datetime(2025, 3, 1, 10), "ravenrx", 1, 10),
    ]
