"""Check verdicts, the check suite, audited ingest and classification tags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.operators.audit import ingest_audited, ingest_audited_backfill
from loadwright.operators.loads import quoted
from loadwright.operators.quality import verdict
from loadwright.plans import catalog, checks


@pytest.mark.parametrize(
    "failures, severity, warn, error, expected",
    [
        (0, "error", None, None, "pass"),
        (1, "error", None, None, "error"),
        (5, "error", 0, 100, "warn"),
        (101, "error", 0, 100, "error"),
        (7, "warn", 5, 10, "warn"),
        (12, "warn", 5, 10, "warn"),
        (3, "warn", 5, 10, "pass"),
        (None, "warn", None, None, "error"),
    ],
)
def test_verdicts(spark, failures, severity, warn, error, expected):
    df = spark.createDataFrame([(failures, severity, warn, error)], "f long, s string, w long, e long")
    got = df.select(verdict(F.col("f"), F.col("s"), F.col("w"), F.col("e")).alias("v")).first().v
    assert got == expected


def test_check_suite_fails_on_error_and_keeps_verdicts(spark, small_dir):
    ws_results = checks.new_workspace(spark, "suite").table("results")
    with pytest.raises(checks.CheckSuiteFailed) as failed:
        checks.run_checks(spark, small_dir, ws_results, checks.configured_checks(spark, small_dir))
    verdicts = {(r.table_name, r.column_name, r.check_name): r for r in failed.value.verdicts.collect()}
    feed = spark.read.parquet(f"{small_dir}/dispense_feed.parquet")
    nulls = feed.where(F.col("source").isNull()).count()
    assert verdicts[("dispense_feed", "source", "not_null")].failures == nulls
    repeated = feed.where("id is not null").groupBy("id").count().where("count > 1").count()
    assert verdicts[("dispense_feed", "id", "unique")].failures == repeated
    assert spark.table(quoted(ws_results)).count() == len(verdicts)


def test_backfill_audit_equals_batch_by_batch_runs(spark, ws):
    rows = [
        # (id, batch, received_at): made-up deliveries over two days
        (1, 10, dt.datetime(2025, 1, 1, 8)), (2, 10, dt.datetime(2025, 1, 1, 9)),
        (3, 11, dt.datetime(2025, 1, 1, 12)), (4, 12, dt.datetime(2025, 1, 2, 1)),
        (5, 12, dt.datetime(2025, 1, 2, 2)), (6, 13, dt.datetime(2025, 1, 1, 23)),
    ]
    df = spark.createDataFrame(rows, "id long, batch_id long, received_at timestamp")
    ingest_audited_backfill(df, "batch_id", "received_at", ws.table("t1"), ws.table("a1"), "dag", "raw_x_v", "m")
    order = sorted({(max(r[2] for r in rows if r[1] == b), b) for b in {r[1] for r in rows}})
    for at, b in order:
        ingest_audited(df.where(F.col("batch_id") == b), ws.table("t2"), ws.table("a2"), "dag", "raw_x_v", "m", at)
    one = sorted(tuple(r) for r in spark.table(ws.table("a1")).collect())
    two = sorted(tuple(r) for r in spark.table(ws.table("a2")).collect())
    assert one == two
    assert [(r.source_count, r.target_count) for r in sorted(spark.table(ws.table("a1")).collect(), key=lambda r: r.audit_datetime)] == [
        (2, 0), (1, 2), (1, 3), (2, 0)
    ]
    t1 = sorted(tuple(r) for r in spark.table(ws.table("t1")).collect())
    t2 = sorted(tuple(r) for r in spark.table(ws.table("t2")).select(*spark.table(ws.table("t1")).columns).collect())
    assert t1 == t2


def test_column_tags(spark, small_dir):
    got = {(r.table_name, r.column_name): (r.classification, r.tag_level) for r in catalog.column_tags(spark, small_dir).collect()}
    assert got[("catalog_tables", "table_name")] == ("sensitive", "column")
    assert got[("catalog_tables", "is_typed")] == ("public", "table")
    assert got[("dispense_feed", "note")] == ("restricted", "column")
    assert got[("dispense_feed", "store_code")] == ("sensitive", "table")
    assert got[("billing_items", "netwr")] == ("restricted", "column")
    assert not any(t == "sales_fact" for t, _ in got)
    feed_cols = spark.read.parquet(f"{small_dir}/dispense_feed.parquet").columns
    assert {c for t, c in got if t == "dispense_feed"} == set(feed_cols)


def test_estimates_within_bounds(spark, sf_dir):
    from loadwright.plans import dispense_reports as d

    feed = spark.read.parquet(f"{sf_dir}/dispense_feed.parquet").withColumn("vendor", F.lower(F.trim("source")))
    exact = {r.vendor: r.n for r in feed.where("id is not null").groupBy("vendor").agg(F.count_distinct("id").alias("n")).collect()}
    for r in d.approx_distinct_dispenses_by_vendor(spark, sf_dir).collect():
        assert abs(r.approx_dispenses - exact[r.vendor]) <= 0.05 * exact[r.vendor]
    amounts = {}
    for r in feed.where("amount is not null").select("vendor", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.vendor, []).append(r.a)
    for r in d.approx_amount_quantiles(spark, sf_dir).collect():
        values = amounts[r.vendor]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_vendor_arrival_lag_against_exact_values(spark, small_dir):
    from loadwright.plans import dispense_reports as d

    feed = spark.read.parquet(f"{small_dir}/dispense_feed.parquet")
    lags = {}
    for r in feed.select(
        F.lower(F.trim("source")).alias("v"),
        F.date_trunc("month", "received_at").cast("date").alias("m"),
        ((F.unix_micros("received_at") - F.unix_micros("dispensed_at")) / 3.6e9).alias("h"),
    ).collect():
        lags.setdefault((r.v, r.m), []).append(r.h)
    for r in d.vendor_arrival_lag(spark, small_dir).collect():
        values = sorted(lags[(r.vendor, r.month)])
        n = len(values)
        assert r.rows == n
        assert r.max_lag_hours == pytest.approx(values[-1])
        assert r.mean_lag_hours == pytest.approx(sum(values) / n)
        assert r.late_share == pytest.approx(sum(v > 48 for v in values) / n)
        for q, v in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


@pytest.mark.parametrize(
    "previous, latest, pct, failures, status",
    [
        (None, 6, "0.00", 2, "pass"),
        (100, 100, "0.00", 2, "pass"),
        (100, 105, "5.00", 5, "pass"),
        (200, 211, "5.50", 6, "warn"),
        (100, 110, "10.00", 10, "warn"),
        (100, 111, "11.00", 11, "error"),
        (100, 97, "-3.00", 5, "pass"),
        (100, 96, "-4.00", 6, "warn"),
        (100, 92, "-8.00", 10, "warn"),
        (100, 91, "-9.00", 11, "error"),
        (0, 5, None, None, "error"),
    ],
)
def test_variance_grades_and_rows(spark, previous, latest, pct, failures, status):
    from decimal import Decimal

    from loadwright.plans.load_history import grade, variance_by_table, variance_failure_rows

    # made-up load history of one table
    loads = [(1, dt.datetime(2025, 1, 2), latest)]
    if previous is not None:
        loads.append((2, dt.datetime(2025, 1, 1), previous))
    history = spark.createDataFrame(
        [("db.t", sid, at, rows) for sid, at, rows in loads],
        "table_name string, snapshot_id long, committed_at timestamp, added_rows long",
    )
    v = variance_by_table(history).withColumn("status", grade("failures"))
    row = v.first()
    assert row.change_pct == (Decimal(pct) if pct is not None else None)
    assert row.failures == failures
    assert row.status == status
    assert variance_failure_rows(v).count() == (failures or 0)


def _variance_failures(tables_dir, table_name):
    import pandas as pd

    commits = pd.read_parquet(f"{tables_dir}/load_commits.parquet")
    manifests = pd.read_parquet(f"{tables_dir}/load_manifests.parquet")
    added = manifests.assign(n=manifests.added_rows_count.fillna(0)).groupby("added_snapshot_id").n.sum()
    mine = commits[commits.table_name == table_name].copy()
    if mine.empty:
        return 0
    mine["rows"] = mine.snapshot_id.map(added).fillna(0).astype(int)
    mine = mine.sort_values(["committed_at", "snapshot_id"], ascending=False)
    latest = int(mine.rows.iloc[0])
    previous = int(mine.rows.iloc[1]) if len(mine) > 1 else latest
    if previous == 0:
        return 2 if latest == 0 else None
    from decimal import ROUND_HALF_UP, Decimal

    pct = (Decimal(100 * (latest - previous)) / Decimal(previous)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    n = int(pct.quantize(Decimal("1"), ROUND_HALF_UP))
    return n if n >= 1 else 2 - n


def test_check_suite_equals_pandas(spark, sf_dir):
    import pandas as pd

    rules = pd.read_parquet(f"{sf_dir}/check_rules.parquet")
    expected = {}
    for r in rules.itertuples():
        if r.check_name == "append_variance":
            failures = _variance_failures(sf_dir, r.table_name)
        else:
            col = pd.read_parquet(f"{sf_dir}/{r.table_name}.parquet", columns=[r.column_name])[r.column_name]
            if r.check_name == "unique":
                counts = col.dropna().value_counts()
                failures = int((counts > 1).sum())
            else:
                failures = int(col.isna().sum())
        warn = 0 if pd.isna(r.warn_above) else int(r.warn_above)
        error = 0 if pd.isna(r.error_above) else int(r.error_above)
        if failures is None:
            status = "error"
        elif r.severity == "error" and failures > error:
            status = "error"
        elif failures > warn:
            status = "warn"
        else:
            status = "pass"
        column = None if r.column_name is None or pd.isna(r.column_name) else r.column_name
        expected[(r.table_name, column, r.check_name)] = (r.severity, failures, status)
    got = {
        (r.table_name, r.column_name, r.check_name): (r.severity, r.failures, r.status)
        for r in checks.run_check_suite(spark, sf_dir).collect()
    }
    assert got == expected


def test_top_stores_equal_pandas(spark, sf_dir):
    import pandas as pd

    from loadwright.plans import dispense_reports as d

    feed = pd.read_parquet(f"{sf_dir}/dispense_feed.parquet", columns=["store_code", "dispensed_at"])
    feed = feed[feed.store_code.notna()]
    feed["month"] = feed.dispensed_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    counts = feed.groupby(["month", "store_code"]).size().reset_index(name="n")
    counts = counts.sort_values(["month", "n", "store_code"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("month").cumcount() + 1
    expected = {(r.month, r.store_code): (float(r.n), r.rank) for r in counts[counts["rank"] <= 10].itertuples()}
    got = {(r.month, r.store_code): (r.approx_rows, r.rank) for r in d.approx_top_stores(spark, sf_dir).collect()}
    assert got == expected


def test_csv_ingest_entry_point_runs_twice(spark, ws, tmp_path):
    from loadwright.plans import csv_batches

    batch = tmp_path / "batch.csv"
    # a made-up delivered file
    batch.write_text("id,name,date,amount,category\n1,Acme,2025-01-01,10.5,pharmacy\n2,Beta,31/02/2025,,grocery\n")
    target, audit = ws.table("csv_ingest"), ws.table("dq_audit")
    for at in ("2025-07-02T10:00:00+00:00", "2025-07-02T12:00:00+00:00", "2025-07-03T01:00:00+00:00"):
        csv_batches.main(
            ["--run-name", "manual_dag", "--schema", "raw_finance_ledger", "--batch", str(batch),
             "--target", target, "--audit-table", audit, "--at", at]
        )
    rows = spark.table(quoted(audit)).orderBy("audit_datetime").collect()
    assert [(r.source_count, r.target_count) for r in rows] == [(2, 0), (2, 2), (2, 0)]
    assert {r.vendor for r in rows} == {"ledger"}
    assert spark.table(quoted(target)).count() == 6


def test_no_rules_give_no_verdicts(spark, ws, small_dir):
    from loadwright.plans.checks import run_checks

    assert run_checks(spark, small_dir, ws.table("verdicts"), []).count() == 0


def test_audited_backfill_adds_columns_when_they_appear(spark, ws, monkeypatch):
    import datetime as dt

    from loadwright.operators import audit

    day = dt.datetime(2025, 7, 1)
    rows = [(1, 1, None, day - dt.timedelta(days=1)), (2, 2, "new", day), (3, 3, None, day + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "id int, batch_id int, note string, received_at timestamp")
    written, append = [], audit.append_table
    monkeypatch.setattr(audit, "append_table", lambda part, table: written.append((table, "note" in part.columns)) or append(part, table))
    target = ws.table("t")
    ingest_audited_backfill(df, "batch_id", "received_at", target, ws.table("a"), "dag", "raw_x_v", "m", {"note": day})
    assert [has_note for table, has_note in written if table == target] == [False, True]
    assert sorted(tuple(r) for r in spark.table(target).select("id", F.coalesce("note", F.lit("")))
                  .collect()) == [(1, ""), (2, "new"), (3, "")]


def test_stored_failures_are_as_many_as_counted(spark, sf_dir):
    from loadwright.plans.check_failures import FAILURE_SCHEMA, store_check_failures

    stored = store_check_failures(spark, sf_dir)
    assert stored.schema.simpleString() == spark.createDataFrame([], FAILURE_SCHEMA).schema.simpleString()
    keys = ["table_name", "column_name", "check_name"]
    counted = {tuple(r[k] for k in keys): r.failures for r in checks.run_check_suite(spark, sf_dir).collect()}
    found = {tuple(r[k] for k in keys): r["count"] for r in stored.groupBy(*keys).count().collect()}
    assert found == {k: n for k, n in counted.items() if n}
    repeated = stored.where("check_name = 'unique' AND table_name = 'dispense_feed'")
    feed = spark.read.parquet(f"{sf_dir}/dispense_feed.parquet").where("id IS NOT NULL")
    assert repeated.agg(F.sum("failing_rows")).first()[0] == feed.count() - feed.groupBy("id").count().where("count = 1").count()
    assert stored.where("check_name = 'not_null'").where(~F.col("record").contains("null")).count() == 0


def test_variance_failures_count_down_and_may_be_unknown(spark):
    import datetime as dt

    from loadwright.plans.check_failures import variance_rows

    day = dt.datetime(2025, 1, 1)
    # made-up loads: half the rows, none before, a single load
    loads = [("half", 1, day, 4), ("half", 2, day + dt.timedelta(1), 2), ("new", 1, day, 0), ("new", 2, day, 9), ("one", 1, day, 5)]
    got = variance_rows(spark.createDataFrame(loads, "table_name string, snapshot_id long, committed_at timestamp, added_rows long"))
    rows = {}
    for r in got.collect():
        rows.setdefault((r.table_name, None if r.change is None else float(r.change)), []).append(r.generated_record)
    assert {k: sorted(v, key=lambda n: n or 0) for k, v in rows.items()} == {("half", -50.0): list(range(-50, 2)), ("new", None): [None], ("one", 0.0): [0, 1]}
