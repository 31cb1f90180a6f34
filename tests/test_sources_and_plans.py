"""Source readers round trips, and properties of the physical plans."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from loadwright.operators.loads import quoted
from loadwright.sources import files, jdbc, tables


def test_from_rows_and_parameter(spark):
    df = tables.from_rows(spark, [(1, "a"), (2, "b"), (3, "c")], "num long, alpha string")
    out = tables.with_parameter(df, "env_var_value", None, "Not found").collect()
    assert [tuple(r) for r in out] == [(1, "a", "Not found"), (2, "b", "Not found"), (3, "c", "Not found")]
    assert tables.with_parameter(df, "p", "set", "x").first().p == "set"


def test_seed_reload_replaces_and_keeps_text(spark, ws):
    folder = ws.path("seed")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "status.csv"), "w") as fh:
        # made-up status rows, one with surrounding spaces and one NULL field
        fh.write("dispense_id,status,status_id,status_date\n")
        fh.write('1," Shipped  ",40,2024-01-02\n')
        fh.write("2,,10,2024-01-03\n")
    schema = "dispense_id bigint, status string, status_id int, status_date date"
    table = ws.table("status_seed")
    assert files.load_seed(spark, folder, table, schema) == 2
    assert files.load_seed(spark, folder, table, schema) == 2
    rows = sorted(spark.table(quoted(table)).collect())
    assert rows[0].status == " Shipped  " and rows[1].status is None
    assert rows[0].status_date == dt.date(2024, 1, 2)


def test_inferred_csv_widens_integers(spark, ws):
    folder = ws.path("inferred")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,amount,date\n1,2.5,2025-01-01\n2,,n/a\n")
    df = files.read_csv(spark, folder)
    assert dict(df.dtypes) == {"id": "bigint", "amount": "double", "date": "string"}


def test_json_documents_keep_nesting(spark, ws):
    folder = ws.path("json")
    os.makedirs(folder, exist_ok=True)
    doc = {"company": "A", "location": "X", "departments": [{"name": "d", "teams": [{"members": [
        {"id": 1, "name": "m", "role": "r", "skills": ["a", "b"]}], "name": "t"}]}]}
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    from loadwright.plans.org_documents import ORG_DOCUMENT

    row = files.read_json(spark, folder, ORG_DOCUMENT).first()
    assert row.departments[0].teams[0].members[0].skills == ["a", "b"]


def test_jdbc_remote_limit_text():
    assert jdbc.limited_query("billing_items", 5) == "SELECT * FROM billing_items FETCH FIRST 5 ROWS ONLY"
    assert jdbc.limited_query("t", 5, dialect="postgres") == "SELECT * FROM t LIMIT 5"


def test_jdbc_connection_comes_from_configuration(spark):
    # made-up connection settings for the test
    spark.conf.set("loadwright.test.url", "jdbc:example://host/db")
    spark.conf.set("loadwright.test.user", "reader")
    assert jdbc.connection_from_conf(spark, "loadwright.test") == {"url": "jdbc:example://host/db", "user": "reader"}
    with pytest.raises(ValueError):
        jdbc.connection_from_conf(spark, "loadwright.missing")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_dispense_feed",
        "daily_dispense_by_vendor",
        "current_dispense_status",
        "validate_dispense_status",
        "status_transition_counts",
        "vendor_correction_report",
        "billing_net_by_document",
        "csv_batch_profile",
        "flatten_org_members",
        "append_variance_check",
    ],
)
def test_reports_stay_on_the_jvm(spark, small_dir, name):
    from loadwright.plans.reference_sql import job_function

    plan = physical(job_function(name)(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from loadwright.plans import dispense_reports

    plan = physical(dispense_reports.late_arrivals_report(spark, small_dir))
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "note" not in read_schema and "product_code" not in read_schema


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_transitions_same_when_every_dispense_is_hot(spark, request, folder):
    from loadwright.plans import dispense_reports

    tables = request.getfixturevalue(folder)
    plain = sorted((tuple(r) for r in dispense_reports.status_transition_counts(spark, tables).collect()), key=repr)
    split = sorted(
        (tuple(r) for r in dispense_reports.status_transition_counts(spark, tables, hot_threshold=1).collect()), key=repr
    )
    assert plain == split


def test_consecutive_pairs_across_chunks(spark):
    from loadwright.operators.sequences import consecutive_pairs

    rows = spark.createDataFrame([(1, i, str(i)) for i in range(200)] + [(2, 0, "a")], "k long, t long, v string")
    pairs = consecutive_pairs(rows, "k", ["t"], "v", hot_threshold=10)
    got = sorted((r.from_value, r.to_value) for r in pairs.collect())
    assert got == sorted((str(i), str(i + 1)) for i in range(199))


def test_many_copies_of_one_status_row_are_all_checked(spark):
    from loadwright.plans import dispense_reports

    row = "1L AS dispense_id, 'filled' AS status, 30 AS status_id, DATE'2025-01-01' AS status_date, TIMESTAMP'2025-01-01 08:00:00' AS updated_at"
    status = spark.range(3_000_000).selectExpr(*row.split(", "))
    checked = dispense_reports.validated_status_rows(status, spark.range(1, 2))
    found = {tuple(r["reasons"]): r["count"] for r in checked.groupBy("reasons").count().collect()}
    assert found == {(): 1, ("repeated",): 2_999_999}
