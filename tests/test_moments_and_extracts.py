"""As-of joins, repeated extracts and volume alerts against step-by-step computations."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loadwright.operators import extracts, moments
from loadwright.operators.extracts import append_new_rows
from loadwright.operators.moments import greatest_until
from loadwright.plans.delivery_volume import delivery_volume_alerts

from .compare import diff


@pytest.mark.parametrize("hot_rows", [1_000_000, 0])
def test_values_known_at_two_moments(spark, hot_rows):
    """Made-up rows; one key has most of them, and many share a moment."""
    draw = random.Random(4)
    key = lambda: draw.choice([1] * 8 + [2, 3, 4, None])
    asks = [(key(), draw.randint(0, 60), draw.randint(0, 60)) for _ in range(800)] + [(1, None, 5), (99, 1, 1)]
    tells = [(key(), draw.randint(0, 60), draw.choice([None, 1, 2]), draw.choice([None, "a", "b"])) for _ in range(400)]
    rank = lambda t: (t[1], -1 if t[2] is None else t[2], "" if t[3] is None else t[3])

    def known(k, at):
        found = [t for t in tells if k is not None and t[0] == k and at is not None and t[1] <= at]
        return max(found, key=rank)[1:] if found else None

    wanted = [(k, a, b, known(k, a), known(k, b)) for k, a, b in asks]
    asking = spark.createDataFrame(asks, "k int, early int, late int").repartition(5)
    telling = spark.createDataFrame(tells, "key int, at int, code int, label string").repartition(5)
    got = greatest_until(asking, "k", {"x": "early", "y": "late"}, telling, "key", "at", ["code", "label"], hot_rows)
    assert diff(got.select("k", "early", "late", "x", "y").collect(), wanted) is None


def test_more_rows_are_ordered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(moments, "ROWS_PER_TASK", 100)
    asking, telling = spark.range(3000).select("id", F.lit(5).alias("late")), spark.range(3000).select(F.col("id").alias("key"), F.lit(4).alias("at"))
    got = greatest_until(asking, "id", {"y": "late"}, telling.withColumn("code", F.col("key") * 2), "key", "at", ["code"])
    assert got.select(F.spark_partition_id()).distinct().count() > 50
    assert got.where("y.at = 4 AND y.code = id * 2").count() == 3000


def test_extracts_are_compared_as_multisets(spark, ws, monkeypatch):
    monkeypatch.setattr(extracts, "COPIES_PER_BLOCK", 2)
    tables = [ws.table(t) for t in ("target", "ledger", "log")]
    rows = lambda *r: spark.createDataFrame(list(r), "name string, value double, day string")
    first = [("a", 0.0, "3"), ("a", 0.0, "3"), ("b", None, None)]
    second = [("a", -0.0, "3")] * 7 + [("b", None, None), ("late", 1.5, "1"), ("late", 1.5, "1"), (None, None, "4")]
    assert append_new_rows(rows(*first), *tables, "day") == 3
    with monkeypatch.context() as patched:  # the run stops before it is logged
        write = extracts.replace_partitions
        patched.setattr(extracts, "replace_partitions", lambda df, table, by: (_ for _ in ()).throw(KeyboardInterrupt()) if table == tables[2] else write(df, table, by))
        with pytest.raises(KeyboardInterrupt):
            append_new_rows(rows(*second), *tables, "day")
    assert append_new_rows(rows(*second), *tables, "day") == 8
    assert append_new_rows(rows(*second), *tables, "day") == 0
    got = spark.table(tables[0]).groupBy("name", "day", "run", "below_cursor").count().collect()
    wanted = [("a", "3", 1, False, 2), ("b", None, 1, False, 1), ("a", "3", 2, False, 5), ("late", "1", 2, True, 2), (None, "4", 2, False, 1)]
    assert diff(got, wanted) is None
    log = spark.table(tables[2]).select("run", "appended_rows", "rows_below_cursor").collect()
    assert diff(log, [(1, 3, 0), (2, 8, 2), (3, 0, 0)]) is None


def test_weekly_rhythm_is_usual_and_outliers_are_not(spark, ws):
    """Made-up deliveries: busy Mondays, no Sundays, one missing and one doubled day."""
    start, counts = dt.datetime(2025, 1, 6, 12), {}
    for day in range(100):
        counts[day] = {0: 40, 6: 0}.get(day % 7, 10)
    counts[70], counts[80] = 0, 25
    rows = [("north ", start + dt.timedelta(days=day)) for day, n in counts.items() for _ in range(n)]
    spark.createDataFrame(rows, "source string, received_at timestamp").write.parquet(f"{ws.path('t')}/dispense_feed.parquet")
    got = delivery_volume_alerts(spark, ws.path("t")).where("unusual").orderBy("received_day").collect()
    assert [(r.received_day - start.date()).days for r in got] == [70, 80]
    assert [(r.rows, r.expected_rows, r.deviation) for r in got] == [(0, 40.0, 0.0), (25, 10.0, 0.0)]


def test_functions_over_ordered_groups(spark):
    from loadwright.functions.user_code import apply_to_ordered_groups

    rows = spark.createDataFrame([(g, n) for g in ("a", "b", None) for n in (3, 1, 2)], "g string, n int").repartition(4)
    got = apply_to_ordered_groups(rows, "g", [F.desc("n")], "tests.compare:first_rows", "g string, n int")
    assert diff(got.collect(), [("a", 3), ("b", 3), (None, 3)]) is None
