"""Repeated and contradicting billing items over several runs."""

from __future__ import annotations

from loadwright.operators.loads import load_log
from loadwright.plans.billing_updates import merge_latest_items
from loadwright.workspace import new_workspace

COLUMNS = "mandt string, vbeln string, posnr string, erdat string, netwr int"


def test_runs_keep_latest_rows_and_quarantine_contradictions_once(spark):
    ws = new_workspace(spark, "billing_runs")
    target, quarantine, log = ws.table("items"), ws.table("refused"), ws.table("log")
    first = [
        ("1", "a", "1", "20250101", 10),
        ("1", "a", "1", "20250101", 10),
        ("1", "b", "1", "20250102", 20),
        ("1", "b", "1", "20250103", 21),
        ("1", "b", "1", "20250103", 22),
        ("1", None, "1", "20250103", 5),
    ]
    later = [("1", "a", "1", "20250104", 11), ("1", "c", "1", "20250105", 30), ("1", "d", "1", None, 40)]
    current = lambda: sorted((r["vbeln"], r["netwr"]) for r in spark.table(target).collect())

    merge_latest_items(spark.createDataFrame(first, COLUMNS), target, quarantine, log)
    assert current() == [("a", 10), ("b", 20)]
    for _ in range(2):
        merge_latest_items(spark.createDataFrame(first + later, COLUMNS), target, quarantine, log)
        assert current() == [("a", 11), ("b", 20), ("c", 30)]
        assert sorted(r["netwr"] for r in spark.table(quarantine).collect()) == [5, 21, 22]
    assert [r["added_rows"] for r in load_log(spark, log).orderBy("committed_at").collect()][0] == 2
