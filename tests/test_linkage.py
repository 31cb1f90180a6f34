"""Record linkage against a brute-force comparison of every pair."""

from __future__ import annotations

import functools
import re

import pytest


@functools.lru_cache(maxsize=None)
def clean(s):
    if s is None:
        return None
    s = s.lower()
    s = re.sub(r"\(.*?\)|\[.*?\]|\{.*?\}", "", s)
    s = re.sub(r"[^ \-_A-Za-z0-9]+", "", s)
    s = re.sub(r"[-_]", " ", s)
    s = re.sub(r" +", " ", s)
    return s.strip()


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_clusters_follow_long_chains(spark):
    from loadwright.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101)]
    edges = spark.createDataFrame(chain, "src long, dst long")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(comp[i] == 1 for i in range(1, 41))
    assert comp[100] == comp[101] == comp[102] == 100
