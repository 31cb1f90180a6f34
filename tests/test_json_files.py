"""JSON files without a given schema, however documents are spread over them."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from loadwright.functions.nested import with_mixed_numbers
from loadwright.plans.org_documents import ORG_FILE
from loadwright.sources.files import load_seed, refresh_from_csv, refresh_from_json

from .compare import norm

# made-up documents
DOCUMENTS = [
    {"company": "a", "location": " x ", "departments": [{"name": "d", "teams": [{"name": "t", "members": [
        {"id": 1, "name": "n", "role": None, "skills": ["b", "a"]}, {"id": "22", "name": "1.50", "skills": []}, {"id": "no number"}, {"id": " 7 "}, {"id": "1.5"},
    ]}]}]},
    {"company": "b", "departments": None, "founded": 1999},
    {"company": "line\nbreak", "departments": []},
    {"location": "only", "departments": [{"teams": []}, {"name": None}], "further": {"x": [1]}},
    {"company": "b", "departments": None, "founded": 1999},
]


def _member(m):
    spelled = str(m["id"]).strip()
    return (int(spelled) if spelled.isdigit() else None, m.get("name"), m.get("role"), m.get("skills"))


def _row(doc):
    listed = lambda rows, one: None if rows is None else [one(r) for r in rows]
    team = lambda t: (listed(t.get("members"), _member), t.get("name"))
    departments = listed(doc.get("departments"), lambda d: (d.get("name"), listed(d.get("teams"), team)))
    return (doc.get("company"), doc.get("location"), departments, doc.get("founded"))


def _write(folder, texts):
    folder.mkdir()
    for n, text in enumerate(texts):
        (folder / f"{n}.json").write_text(text)
    return str(folder)


@pytest.mark.parametrize("files", [
    [json.dumps(d) for d in DOCUMENTS],
    [json.dumps(DOCUMENTS, indent=2)],
    [json.dumps(DOCUMENTS[3:]), json.dumps(DOCUMENTS[0], indent=1), json.dumps(DOCUMENTS[1:3])],
])
def test_documents_however_spread(spark, ws, tmp_path, files):
    table = ws.table("documents")
    for _ in range(2):
        path = tmp_path / f"files{_}"
        assert refresh_from_json(spark, _write(path, files), table, ORG_FILE) == len(DOCUMENTS)
    got = spark.table(table)
    assert got.select(*ORG_FILE.names).schema.simpleString() == ORG_FILE.simpleString() and "further" in got.columns
    rows = [norm(tuple(r)) for r in got.select(*ORG_FILE.names).collect()]
    assert sorted(rows, key=repr) == sorted((norm(_row(d)) for d in DOCUMENTS), key=repr)


def test_mixed_numbers_are_read_without_opening_files_again(spark, ws, tmp_path):
    """Numbers among texts are no texts to the reader, and mean what they meant as texts."""
    ids = [5, "5", 5.0, " -7 ", 10**30, 1e2, {"a": 1}, [1], None, True, "x", "+8", 2**63 - 1]
    path = _write(tmp_path / "files", [json.dumps([{"founded": i, "further": {"founded": i}} for i in ids])])
    found = spark.read.option("multiLine", True).json(path).schema
    read = with_mixed_numbers(found, ORG_FILE)
    assert read["founded"].dataType == T.VariantType() and read["further"].dataType == found["further"].dataType
    refresh_from_json(spark, path, ws.table("documents"), ORG_FILE)
    got = [r["founded"] for r in spark.table(ws.table("documents")).collect()]
    assert got == [5, 5, None, -7, None, None, None, None, None, None, None, 8, 2**63 - 1]


def test_broken_file_keeps_the_table(spark, ws, tmp_path):
    table = ws.table("documents")
    refresh_from_json(spark, _write(tmp_path / "good", ['{"company": "a"}']), table, ORG_FILE)
    assert spark.table(table).first()["founded"] is None
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        refresh_from_json(spark, _write(tmp_path / "bad", ['{"company": "a"}', '{"company": ']), table, ORG_FILE)
    assert spark.table(table).count() == 1


def test_csv_texts_with_line_breaks(spark, ws, tmp_path):
    (tmp_path / "rows.csv").write_text('id,note\n1,"two\nlines, ""quoted"""\n2,plain\n')
    wanted = [(1, 'two\nlines, "quoted"'), (2, "plain")]
    load_seed(spark, str(tmp_path), ws.table("seed"), "id int, note string", multi_line=True)
    refresh_from_csv(spark, str(tmp_path), ws.table("inferred"), multi_line=True)
    for name in ("seed", "inferred"):
        assert sorted(tuple(r) for r in spark.table(ws.table(name)).collect()) == wanted
