"""Multi-run behaviour of the load functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadwright.operators import loads


def rows(spark, table, order="id"):
    return [tuple(r) for r in spark.table(loads.quoted(table)).orderBy(F.col(order).asc_nulls_first()).collect()]


def test_replace_then_replace_again(spark, ws):
    t = ws.table("replaced")
    df1 = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert loads.replace_table(df1, t, properties={"tag.classification": "public"}) == 2
    df2 = spark.createDataFrame([(3, "c")], "id int, v string")
    assert loads.replace_table(df2, t) == 1
    assert rows(spark, t) == [(3, "c")]
    assert loads.table_properties(spark, t)["tag.classification"] == "public"


def test_replace_reading_itself(spark, ws):
    t = ws.table("self_read")
    loads.replace_table(spark.createDataFrame([(1, "a")], "id int, v string"), t)
    doubled = spark.table(t).unionByName(spark.table(t).withColumn("id", F.col("id") + 1))
    loads.replace_table(doubled, t)
    assert rows(spark, t) == [(1, "a"), (2, "a")]


def test_append_creates_evolves_and_keeps_copies(spark, ws):
    t = ws.table("appended")
    assert loads.append_table(spark.createDataFrame([(1, "a"), (1, "a")], "id int, v string"), t) == 2
    assert loads.append_table(spark.createDataFrame([(2, 9)], "id int, w int"), t) == 1
    assert rows(spark, t) == [(1, "a", None), (1, "a", None), (2, None, 9)]


@pytest.mark.parametrize(
    "target, source, expected",
    [
        ([(1, "a"), (2, "b")], [(2, "x"), (3, "c")], [(1, "a"), (2, "x"), (3, "c")]),
        ([(1, "a")], [(1, None)], [(1, None)]),
        ([(None, "a")], [(None, "b")], [(None, "a"), (None, "b")]),
    ],
)
def test_merge_cases(spark, ws, target, source, expected):
    t = ws.table("merged")
    loads.replace_table(spark.createDataFrame(target, "id int, v string"), t)
    loads.merge_table(spark.createDataFrame(source, "id int, v string"), t, ["id"])
    assert sorted(rows(spark, t), key=repr) == sorted(expected, key=repr)


def test_merge_ambiguous_leaves_target(spark, ws):
    t = ws.table("ambiguous")
    loads.replace_table(spark.createDataFrame([(1, "a")], "id int, v string"), t)
    with pytest.raises(loads.MergeConflict):
        loads.merge_table(spark.createDataFrame([(1, "x"), (1, "y")], "id int, v string"), t, ["id"])
    assert rows(spark, t) == [(1, "a")]


def test_merge_new_and_missing_columns_keep_properties(spark, ws):
    t = ws.table("evolving")
    loads.replace_table(spark.createDataFrame([(1, "a")], "id int, v string"), t, properties={"tag.x": "y"})
    loads.merge_table(spark.createDataFrame([(2, "b", 9)], "id int, v string, w int"), t, ["id"])
    assert rows(spark, t) == [(1, "a", None), (2, "b", 9)]
    loads.merge_table(spark.createDataFrame([(1,), (3,)], "id int"), t, ["id"])
    assert rows(spark, t) == [(1, "a", None), (2, "b", 9), (3, None, None)]
    assert loads.table_properties(spark, t)["tag.x"] == "y"


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, ws):
    t = ws.table("bucketed")
    files = lambda: set(spark.table(t).inputFiles())
    first = spark.createDataFrame([(i, "old") for i in range(200)] + [(None, "x")], "id int, v string")
    assert loads.merge_table(first, t, ["id"], buckets=16) == 201
    before = files()
    assert loads.merge_table(spark.createDataFrame([(7, "new", 1), (500, "new", 2)], "id int, v string, w int"), t, ["id"]) == 2
    unchanged = before & files()
    assert len({f.split("merge_bucket=")[1].split("/")[0] for f in before - unchanged}) <= 2 and len(unchanged) >= len(before) // 2
    got = sorted((tuple(r) for r in spark.table(t).select("id", "v", "w").collect()), key=repr)
    wanted = [(i, "old", None) for i in range(200) if i != 7] + [(7, "new", 1), (500, "new", 2), (None, "x", None)]
    assert got == sorted(wanted, key=repr)
    with pytest.raises(loads.MergeConflict):
        loads.merge_table(spark.createDataFrame([(7, "a"), (7, "b")], "id int, v string"), t, ["id"])


def test_load_log(spark, ws):
    log = ws.table("load_log")
    assert loads.load_log(spark, log).count() == 0
    loads.record_load(spark, log, "db.t", "append", 5)
    loads.record_load(spark, log, "db.t", "append", 3)
    assert sorted(r.added_rows for r in loads.load_log(spark, log).collect()) == [3, 5]


def test_partitioned_table_keeps_its_partitions(spark, ws):
    table = ws.table("by_day")
    schema = "day string, id int, v string"
    loads.append_table(spark.createDataFrame([("a", 1, "x")], schema), table, ["day"])
    loads.append_table(spark.createDataFrame([("b", 2, "x")], schema), table, ["day"])
    loads.append_table(spark.createDataFrame([("b", 3, "x", 1.5)], schema + ", w double"), table)
    loads.merge_table(spark.createDataFrame([("b", 2, "new"), ("c", 4, "x")], schema), table, ["id"])
    rows = {tuple(r) for r in spark.table(table).select("id", "v", "w", "day").collect()}
    assert rows == {(1, "x", None, "a"), (2, "new", None, "b"), (3, "x", 1.5, "b"), (4, "x", None, "c")}
    assert loads.partition_columns(spark, table) == ["day"]
    loads.replace_table(spark.createDataFrame([("d", 5, "x")], schema), table)
    assert [tuple(r) for r in spark.table(table).select("id", "day").collect()] == [(5, "d")]
    assert loads.partition_columns(spark, table) == ["day"]


@pytest.mark.parametrize("stopped_at, expected", [("__staging_", {1, 3}), ("DROP TABLE", {2, 3})])
def test_stopped_swap_loses_no_table(spark, ws, monkeypatch, stopped_at, expected):
    """The run ends before the new version gets its name, or before the old one is dropped."""
    table = ws.table("swapped")
    loads.replace_table(spark.createDataFrame([(1,)], "id int"), table)
    run = type(spark).sql

    def stopping(session, statement, *args, **kwargs):
        if stopped_at in statement and ("RENAME" in statement or "DROP" in statement):
            raise KeyboardInterrupt
        return run(session, statement, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopping)
        with pytest.raises(KeyboardInterrupt):
            loads.replace_table(spark.createDataFrame([(2,)], "id int"), table)
    loads.append_table(spark.createDataFrame([(3,)], "id int"), table)
    assert {r.id for r in spark.table(table).collect()} == expected
