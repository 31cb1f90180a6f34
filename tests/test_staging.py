"""Staging loads: restarts, tags, load log and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadwright.operators import tags
from loadwright.operators.loads import load_log, quoted
from loadwright.plans import dispense_staging

from .compare import as_multiset


class Stop(RuntimeError):
    pass


def test_backfill_survives_a_stop_between_write_and_log(spark, ws, small_dir):
    feed = spark.read.parquet(f"{small_dir}/dispense_feed.parquet")
    staging, log = ws.table("backfill_stg"), ws.table("backfill_log")

    def stop_after_second_write(step):
        if step == 1:
            raise Stop()

    with pytest.raises(Stop):
        dispense_staging.backfill_batches(feed, staging, log, rows_per_step=500, after_write=stop_after_second_write)
    # the second step's rows are written but not logged: the restart must not repeat them
    dispense_staging.backfill_batches(feed, staging, log, rows_per_step=500)
    # a further run finds nothing to do
    assert dispense_staging.backfill_batches(feed, staging, log, rows_per_step=500) == 0
    got = spark.table(quoted(staging)).select(*feed.columns).collect()
    assert as_multiset(got) == as_multiset(feed.collect())
    logged = spark.table(quoted(log))
    assert logged.count() == feed.select("batch_id").distinct().count()
    assert logged.agg(F.sum("rows_added")).first()[0] == feed.count()


def test_stage_status_tags_and_log(spark, ws, small_dir):
    rules = spark.read.parquet(f"{small_dir}/tag_rules.parquet")
    status = spark.read.parquet(f"{small_dir}/dispense_status.parquet")
    staging = ws.table("status_stg")
    from loadwright.operators.loads import append_table, record_load

    added = append_table(status, staging)
    tags.apply_rules(spark, staging, rules, "dispense_status")
    record_load(spark, ws.table("log"), staging, "append", added)
    effective = {r.column_name: (r.classification, r.tag_level) for r in tags.column_tags(spark, staging).collect()}
    assert effective["status"] == ("restricted", "column")
    assert effective["status_date"] == ("sensitive", "column")
    assert effective["dispense_id"] == ("public", "table")
    assert [r.added_rows for r in load_log(spark, ws.table("log")).collect()] == [status.count()]


def test_stage_vendor_batches_one_run_per_batch(spark, ws, small_dir):
    feed = spark.read.parquet(f"{small_dir}/dispense_feed.parquet")
    rules = spark.read.parquet(f"{small_dir}/tag_rules.parquet")
    batches = [
        r.batch_id
        for r in dispense_staging.vendor_rows(feed, "ravenrx").select("batch_id").distinct().orderBy("batch_id").collect()
    ]
    staging = ws.table("dispense_stg_ravenrx")
    for b in batches[:3]:
        dispense_staging.stage_batches(
            feed, "ravenrx", staging, ws.table("log"), ws.table("results"), rules, [], batch_ids=[b]
        )
    expected = dispense_staging.vendor_rows(feed, "ravenrx").where(F.col("batch_id").isin(batches[:3]))
    assert as_multiset(spark.table(quoted(staging)).collect()) == as_multiset(expected.collect())
    assert load_log(spark, ws.table("log")).count() == 3
    assert tags.column_tags(spark, staging).where("column_name = 'note'").first().classification == "restricted"


def test_staging_many_batches_logs_each(spark, ws, small_dir):
    feed = spark.read.parquet(f"{small_dir}/dispense_feed.parquet")
    rules = spark.read.parquet(f"{small_dir}/tag_rules.parquet")
    dispense_staging.stage_batches(feed, "ravenrx", ws.table("stg"), ws.table("log"), ws.table("results"), rules, [])
    logged = {(r.load_id, r.added_rows) for r in load_log(spark, ws.table("log")).collect()}
    counts = dispense_staging.vendor_rows(feed, "ravenrx").groupBy("batch_id").count().collect()
    assert logged == {(str(r["batch_id"]), r["count"]) for r in counts}


def test_cursor_keeps_rows_at_or_after_mark(spark, ws):
    from loadwright.operators.loads import replace_table

    target = ws.table("cursor_target")
    src = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert dispense_staging.since_high_water_mark(src, target, "id").count() == 3
    replace_table(spark.createDataFrame([(1,), (2,)], "id int"), target)
    assert sorted(r.id for r in dispense_staging.since_high_water_mark(src, target, "id").collect()) == [2, 3]


def test_staging_checks_write_verdicts_then_fail(spark, ws, small_dir):
    from loadwright.operators.quality import Check, CheckSuiteFailed

    feed = spark.read.parquet(f"{small_dir}/dispense_feed.parquet")
    rules = spark.read.parquet(f"{small_dir}/tag_rules.parquet")
    checks = [
        Check("dispense_feed", "id", "unique", "error"),
        Check("dispense_feed", "source", "not_null", "warn"),
    ]
    staging = ws.table("dispense_stg_ravenrx")
    rows = dispense_staging.vendor_rows(feed, "ravenrx")
    repeated = rows.where("id is not null").groupBy("id").count().where("count > 1").count()
    if repeated:
        with pytest.raises(CheckSuiteFailed) as failed:
            dispense_staging.stage_batches(feed, "ravenrx", staging, ws.table("log"), ws.table("results"), rules, checks)
        verdicts = {r.check_name: r for r in failed.value.verdicts.collect()}
    else:
        dispense_staging.stage_batches(feed, "ravenrx", staging, ws.table("log"), ws.table("results"), rules, checks)
        verdicts = {r.check_name: r for r in spark.table(quoted(ws.table("results"))).collect()}
    assert verdicts["unique"].failures == repeated
    assert verdicts["not_null"].failures == 0
    assert verdicts["not_null"].status == "pass"
    assert spark.table(quoted(staging)).count() == rows.count()


def test_incremental_status_merge_over_two_runs(spark, ws, small_dir):
    import datetime as dt

    from loadwright.operators.versions import latest_per_key
    from loadwright.plans.dispense_reports import STATUS_COLUMNS, STATUS_ORDER

    status = spark.read.parquet(f"{small_dir}/dispense_status.parquet").where("dispense_id is not null")
    cut = status.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    older = status.where(F.col("updated_at") < F.lit(cut))
    target = ws.table("current_status")
    first_at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    second_at = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    dispense_staging.merge_latest_status(older, target, first_at)
    dispense_staging.merge_latest_status(status, target, second_at)
    got = spark.table(quoted(target))
    expected = latest_per_key(status, ["dispense_id"], STATUS_ORDER)
    assert as_multiset(got.select(*STATUS_COLUMNS).collect()) == as_multiset(expected.select(*STATUS_COLUMNS).collect())
    # keys the second run did not touch keep the first run's stamp
    mark = older.agg(F.max("updated_at")).first()[0]
    untouched = status.groupBy("dispense_id").agg(F.max("updated_at").alias("u")).where(F.col("u") < F.lit(mark))
    stamps = got.join(untouched, "dispense_id").select("dl_load_date").distinct().collect()
    assert [r.dl_load_date for r in stamps] in ([], [first_at.replace(tzinfo=None)])
