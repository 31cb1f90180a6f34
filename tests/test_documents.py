"""Parsing structure documents: what counts as parsed and what is kept."""

from __future__ import annotations

import pytest

from loadwright.plans import org_documents

# made-up documents for the test, including broken ones
BODIES = [
    (1, '{"company": "A", "location": "X", "departments": [{"name": "d", "teams": [{"members": '
        '[{"id": 1, "name": "m", "role": null, "skills": ["s1", "s2"]}, {"id": "x7", "name": "n", "role": "r", '
        '"skills": []}], "name": "t"}, {"members": [], "name": "empty"}]}]}'),
    (2, '{"company": "A", "departments": [{"name": "d", "teams": [{"members": [{"id": 1,'),
    (3, '[{"company": "A"}]'),
    (4, '{"company": "B", "founded": 1999, "departments": null}'),
    (5, '{"company": "C"} trailing'),
    (6, '{\n  "company": "D",\n  "departments": []\n}'),
    (7, '{"company": "E"}\n\t '),
]


def payloads(spark):
    import datetime as dt

    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(pid, f"f{pid}.json", at, body) for pid, body in BODIES],
        "payload_id long, file_name string, received_at timestamp, body string",
    )


def test_parsed_and_quarantined(spark, ws):
    target, quarantine = ws.table("docs"), ws.table("bad")
    good, bad = org_documents.ingest_documents(payloads(spark), target, quarantine)
    assert (good, bad) == (4, 3)
    assert sorted(r.payload_id for r in spark.table(quarantine).collect()) == [2, 3, 5]
    docs = {r.payload_id: r for r in spark.table(target).collect()}
    assert docs[4].company == "B" and docs[4].departments is None
    assert docs[6].departments == []
    members = docs[1].departments[0].teams[0].members
    assert [m.id for m in members] == [1, None]
    assert members[0].skills == ["s1", "s2"]


def test_members_positions_and_counts(spark):
    docs = org_documents.parsed_documents(payloads(spark))
    rows = org_documents.members(docs).collect()
    assert [(r.payload_id, r.dept_pos, r.team_pos, r.member_pos, r.member_id) for r in rows] == [
        (1, 1, 1, 1, 1),
        (1, 1, 1, 2, None),
    ]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_parsed_bodies_are_exactly_the_json_objects(spark, request, folder):
    import json

    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/org_payloads.parquet").select("payload_id", "body").collect()
    expected = set()
    for r in rows:
        try:
            if isinstance(json.loads(r.body), dict):
                expected.add(r.payload_id)
        except ValueError:
            pass
    docs = org_documents.parsed_documents(org_documents.payloads(spark, tables))
    assert {r.payload_id for r in docs.select("payload_id").collect()} == expected


def _walk_members(rows):
    """Brute-force flattening of the parsed documents with Python's json."""
    import json

    def as_list(v):
        return v if isinstance(v, list) else []

    def as_id(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

    out = set()
    for r in rows:
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for di, d in enumerate(as_list(doc.get("departments")), 1):
            for ti, team in enumerate(as_list((d or {}).get("teams")), 1):
                for mi, m in enumerate(as_list((team or {}).get("members")), 1):
                    m = m or {}
                    out.add((r.payload_id, di, ti, mi, as_id(m.get("id")), m.get("name")))
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_flattened_members_equal_a_python_walk(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/org_payloads.parquet").select("payload_id", "body").collect()
    got = {
        (x.payload_id, x.dept_pos, x.team_pos, x.member_pos, x.member_id, x.member_name)
        for x in org_documents.flatten_org_members(spark, tables).collect()
    }
    assert got == _walk_members(rows)


def _documents(rows):
    import json

    for r in rows:
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            yield r.payload_id, doc


def _items(v):
    return [x or {} for x in v] if isinstance(v, list) else []


def _member_id(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_skill_counts_and_headcount_equal_a_python_walk(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/org_payloads.parquet").select("payload_id", "body").collect()
    skills, heads = {}, {}
    for pid, doc in _documents(rows):
        company = doc.get("company")
        if "departments" in doc and not isinstance(doc["departments"], (list, type(None))):
            continue
        for d in _items(doc.get("departments")):
            h = heads.setdefault((company, d.get("name")), (set(), set(), set()))
            h[2].add(pid)
            for team in _items(d.get("teams")):
                if team.get("name") is not None:
                    h[1].add(team["name"])
                for m in _items(team.get("members")):
                    mid = _member_id(m.get("id"))
                    if mid is None:
                        continue
                    h[0].add(mid)
                    for s in m.get("skills") or []:
                        if s is not None:
                            skills.setdefault((company, s), set()).add(mid)
    got_skills = {(r.company, r.skill): r.members for r in org_documents.org_skill_counts(spark, tables).collect()}
    assert got_skills == {k: len(v) for k, v in skills.items()}
    got_heads = {
        (r.company, r.department): (r.members, r.teams, r.payloads)
        for r in org_documents.department_headcount(spark, tables).collect()
    }
    assert got_heads == {k: (len(a), len(b), len(c)) for k, (a, b, c) in heads.items()}
