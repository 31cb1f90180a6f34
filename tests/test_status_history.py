"""The status history of a stream, in any order and with stops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loadwright.streaming import status_history
from loadwright.streaming.status_history import STATUS_SCHEMA, StatusHistory, keep_status_history

from .compare import diff

DAY = dt.datetime(2025, 5, 1)


def _rows(n: int, seed: int) -> list[tuple]:
    """Made-up statuses with copies, ties and NULLs; one dispense has a third of them."""
    draw = random.Random(seed)
    one = lambda: (
        draw.choice([1, 1, 1, 1, *range(2, 9), None]), draw.choice(["filled", "shipped", None]), draw.choice([30, 40, None]),
        DAY.date(), DAY + dt.timedelta(hours=draw.randint(0, 5)),
    )
    rows = [one() for _ in range(n)]
    return rows + rows[:3]


def _rank(row: tuple) -> tuple:
    lowest = lambda v: (v is not None, v or 0) if not isinstance(v, str) else (True, v)
    return lowest(row[4]), lowest(row[2]), (row[1] is not None, row[1] or "")


def _expected(batches: list[list[tuple]]) -> list[tuple]:
    everything = [r for batch in batches for r in batch]
    top = {i: max((r for r in everything if r[0] == i), key=_rank) for i in {r[0] for r in everything} - {None}}
    out, earlier = [], []
    for batch in batches:
        for r in batch:
            late = r[0] is not None and any(e[0] == r[0] and _rank(e) > _rank(r) for e in earlier)
            now = top.get(r[0])
            out.append((*r, late, *((now[1], now[2], now[4]) if now else (None, None, None))))
        earlier += batch
    return out


def test_history_over_restarts_and_new_checkpoints(spark, ws, monkeypatch):
    monkeypatch.setattr(status_history, "EPOCHS_TOGETHER", 2)
    batches = [_rows(12, seed) for seed in range(7)]
    schema = spark.createDataFrame([], STATUS_SCHEMA).schema
    for number, batch in enumerate(batches):
        # the last two deliveries come through a stream with a checkpoint of its own
        part = "a" if number < 5 else "b"
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(ws.path(f"landing_{part}"))
        got = keep_status_history(spark, ws.path(f"landing_{part}"), schema, ws.path("out"), ws.path(f"checkpoint_{part}"), ws.table("current"), 1)
    assert diff(got.collect(), _expected(batches)) is None
    assert spark.table(ws.table("current")).count() == len({r[0] for b in batches for r in b} - {None})


@pytest.mark.parametrize("stopped_after", ["history", "changes"])
def test_repeated_micro_batch_changes_nothing(spark, ws, monkeypatch, stopped_after):
    batches, history = [_rows(10, seed) for seed in (3, 4, 5)], StatusHistory(ws.path("out"))
    frames = [spark.createDataFrame(b, STATUS_SCHEMA) for b in batches]
    write = status_history.write_epoch

    def stops(df, base, epoch_id):
        write(df, base, epoch_id)
        if epoch_id == 1 and base.endswith(stopped_after):
            raise KeyboardInterrupt

    history.add(frames[0], 0)
    with monkeypatch.context() as patched:
        patched.setattr(status_history, "write_epoch", stops)
        with pytest.raises(KeyboardInterrupt):
            history.add(frames[1], 1)
    history.add(frames[1], 1)
    history.add(frames[2], 2)
    assert diff(history.rows(spark).collect(), [r[:6] for r in _expected(batches)]) is None
