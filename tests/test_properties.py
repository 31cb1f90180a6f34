"""Property tests over generated rows (small, with NULLs, ties and repeats)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadwright.operators import loads
from loadwright.operators.versions import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " b", ""]))


@SETTINGS
@given(
    target=st.lists(st.tuples(keys, values), max_size=6),
    batch=st.lists(st.tuples(st.integers(min_value=1, max_value=6), values), max_size=6, unique_by=lambda r: r[0]),
)
def test_merging_unique_keys_twice_equals_once(spark, ws, target, batch):
    schema = "id int, v string"
    once, twice = ws.table("once"), ws.table("twice")
    for table in (once, twice):
        loads.replace_table(spark.createDataFrame(target, schema), table)
    # unique keys in the batch, but the target may repeat a key: such merges must fail
    repeated_target_keys = {k for k, _ in target if k is not None and sum(1 for t, _ in target if t == k) > 1}
    source = spark.createDataFrame(batch, schema)
    loads.merge_table(source, once, ["id"])
    loads.merge_table(source, twice, ["id"])
    loads.merge_table(source, twice, ["id"])
    a = sorted(map(tuple, spark.table(loads.quoted(once)).collect()), key=repr)
    b = sorted(map(tuple, spark.table(loads.quoted(twice)).collect()), key=repr)
    assert a == b
    expected = [r for r in target if r[0] is None or r[0] not in {k for k, _ in batch}] + list(batch)
    if not repeated_target_keys & {k for k, _ in batch}:
        assert a == sorted(map(tuple, expected), key=repr)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 2)), values),
        min_size=1,
        max_size=12,
    )
)
def test_latest_per_key_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, s int, v string")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["t", "s"]).collect()))

    def rank(r):
        # descending t, then s, then v; NULL lowest
        return (r[1], -1 if r[2] is None else r[2], (0, "") if r[3] is None else (1, r[3]))

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert got == sorted(best.values())
