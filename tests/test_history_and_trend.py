"""Version histories and check trends against step-by-step computations."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from loadwright.operators.history import versions
from loadwright.operators.quality import Check
from loadwright.plans.check_trend import failure_trend
from loadwright.plans.dispense_versions import dispense_versions

from .compare import diff

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("hot_rows", [1_000_000, 5, 0])
def test_versions_equal_a_walk(spark, hot_rows):
    """Made-up observations: one key with very many, others with few, contents that return."""
    draw = random.Random(1)
    rows = [("hot", i, draw.choice(["a", "a", "a", None]), 1) for i in range(3000)]
    rows += [(key, i, draw.choice(["a", "b"]), None) for key in (None, "x", "y") for i in range(draw.randint(1, 9))]
    rows += [("steady", i, "same", 0) for i in range(2000)]
    wanted = []
    for key in {r[0] for r in rows}:
        found = []
        for _, at, *content in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if not found or found[-1][1] != content:
                found.append((at, content))
        ends = [at for at, _ in found[1:]] + [None]
        wanted += [(key, at, *content, n, end) for n, ((at, content), end) in enumerate(zip(found, ends), 1)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "key string, at int, text string, number int").repartition(7)
    got = versions(frame, ["key"], "at", ["text", "number"], hot_rows)
    assert diff(got.select("key", "at", "text", "number", "version", "valid_to").collect(), wanted) is None


def test_dispense_history_when_every_dispense_is_hot(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/dispense_feed.parquet")
    assert diff(dispense_versions(feed).collect(), dispense_versions(feed, hot_rows=0).collect()) is None


def _variance(rows: int, previous: int) -> int | None:
    if previous == 0:
        return 2 if rows == 0 else None
    half_up = lambda x, places: x.quantize(Decimal(1).scaleb(-places), "ROUND_HALF_UP")
    n = int(half_up(half_up(Decimal(100 * (rows - previous)) / previous, 2), 0))
    return n if n >= 1 else 2 - n


def test_trend_equals_checking_after_every_load(spark, ws):
    draw = random.Random(2)
    # made-up deliveries; files 3 and 4 arrive at the same moment
    feed = [
        (draw.choice([None, 7, 7, 7, *range(100, 160)]), draw.choice([None, "north", "south"]), batch, START + dt.timedelta(hours=min(batch, 3), minutes=draw.randint(0, 50) if batch < 3 else 59))
        for batch in (4, 1, 3, 2, 6) for _ in range(draw.randint(1, 40))
    ]
    people = [(1,), (1,), (1,), (2,), (3,), (3,), (None,)]
    commits = [(i, "db.t", START + dt.timedelta(days=i // 2), "append", None) for i in range(8)] + [(99, "db.other", START, "append", None)]
    manifests = [(f"m{n}", i, rows, 0, 0, 0, 0) for n, (i, rows) in enumerate([(0, 10), (1, 10), (2, None), (4, 5), (4, 2), (5, 7), (6, 3), (7, 1000)])]
    folder = ws.path("tables")
    tables = {
        "dispense_feed": (feed, "id long, source string, batch_id long, received_at timestamp"),
        "people_a": (people, "person_id long"),
        "load_commits": (commits, "snapshot_id long, table_name string, committed_at timestamp, operation string, parent_id long"),
        "load_manifests": (manifests, "manifest_path string, added_snapshot_id long, added_rows_count long, existing_rows_count long, deleted_rows_count long, content int, partition_spec_id int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    asked = [
        ("dispense_feed", "id", "unique"), ("dispense_feed", "id", "unique"), ("dispense_feed", "id", "not_null"),
        ("dispense_feed", "source", "not_null"), ("people_a", "person_id", "unique"), ("people_a", "person_id", "not_null"),
        ("db.t", None, "append_variance"), ("db.none", None, "append_variance"), ("missing", "id", "unique"), ("people_a", "missing", "not_null"),
    ]

    wanted = []

    def add(table, column, check, results):
        for (load, at, failures), previous in zip(results, [None, *(r[2] for r in results)]):
            wanted.append((table, column, check, load, at, failures, None if previous is None or failures is None else failures - previous))

    def failures(check, values):
        return sum(v is None for v in values) if check == "not_null" else sum(values.count(v) > 1 for v in set(values) - {None})

    loads = sorted((max(r[3] for r in feed if r[2] == b), b) for b in {r[2] for r in feed})
    for column, check in (("id", "unique"), ("id", "not_null"), ("source", "not_null")):
        seen, results = set(), []
        for at, batch in loads:
            seen.add(batch)
            results.append((batch, at, failures(check, [r[column == "source"] for r in feed if r[2] in seen])))
        add("dispense_feed", column, check, results)
    for check in ("unique", "not_null"):
        add("people_a", "person_id", check, [(None, None, failures(check, [r[0] for r in people]))])
    counts = [sum(m[2] or 0 for m in manifests if m[1] == c[0]) for c in commits[:8]]
    add("db.t", None, "append_variance", [(c[0], c[2], _variance(n, p)) for c, n, p in zip(commits, counts, [counts[0], *counts])])

    got = failure_trend(spark, folder, [Check(*c, "warn") for c in asked])
    assert diff(got.collect(), wanted) is None
    assert failure_trend(spark, folder, []).count() == 0
