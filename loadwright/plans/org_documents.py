"""Jobs over delivered company-structure JSON documents (``org_payloads``).

A body is parsed when it is one complete JSON object. It is read with the
declared nested type; fields outside the type are dropped, missing or NULL
fields read NULL, array order is kept, and a member id that is not a JSON
integer reads NULL while the rest of the document is kept (Spark's partial
results for JSON). Other bodies go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.operators.loads import replace_table
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
    ]
)
TEAM = T.StructType([T.StructField("members", T.ArrayType(MEMBER)), T.StructField("name", T.StringType())])
DEPARTMENT = T.StructType([T.StructField("name", T.StringType()), T.StructField("teams", T.ArrayType(TEAM))])
ORG_DOCUMENT = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("departments", T.ArrayType(DEPARTMENT)),
    ]
)
#: The same documents as they come in files, where some say when the company was founded.
ORG_FILE = T.StructType([*ORG_DOCUMENT.fields, T.StructField("founded", T.LongType())])
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "org_payloads")


def is_one_object(body) -> Column:
    """The text is a single complete JSON object (nothing after it).

    Spark's JSON functions stop reading after the first value, so the text is also put
    inside an object of its own: what follows it there is reached only if the text ends where
    its first value does, or goes on with further fields. Inside an array those are no JSON."""
    body = F.col(body) if isinstance(body, str) else body
    # JSON allows space, tab, CR and LF around a value
    trimmed = F.regexp_replace(body, r"[ \t\r\n]+$", "")
    inside = F.get_json_object(F.concat(F.lit('{"text":'), body, F.lit(',"end_of_text_reached":1}')), "$.end_of_text_reached")
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & trimmed.endswith("}") & F.coalesce((inside == "1") & alone, F.lit(False))


def with_parsed(raw: DataFrame) -> DataFrame:
    """Adds ``parsed`` (bool) and ``doc`` (the document read with the declared
    type) to payload rows."""
    return raw.withColumn("parsed", is_one_object("body")).withColumn(
        "doc", F.from_json("body", ORG_DOCUMENT, JSON_OPTIONS)
    )


def parsed_documents(raw: DataFrame) -> DataFrame:
    """Parsed payloads: payload_id, company, location, departments."""
    return with_parsed(raw).where("parsed").select(
        "payload_id", F.col("doc.company"), F.col("doc.location"), F.col("doc.departments")
    )


def ingest_documents(raw: DataFrame, target: str, quarantine: str) -> tuple[int, int]:
    """Replace ``target`` with the parsed documents (nesting kept) and
    ``quarantine`` with (payload_id, file_name) of the others. Returns the two
    row counts."""
    from pyspark import StorageLevel

    checked = with_parsed(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = replace_table(
            checked.where("parsed").select(
                "payload_id", F.col("doc.company"), F.col("doc.location"), F.col("doc.departments")
            ),
            target,
        )
        bad = replace_table(checked.where(~F.col("parsed")).select("payload_id", "file_name"), quarantine)
    finally:
        checked.unpersist()
    return good, bad


def ingest_org_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered structure documents into a nested table, quarantining
    the bodies that are not one complete JSON object."""
    ws = new_workspace(spark, "ingest_org_json")
    target, quarantine = ws.table("org_documents"), ws.table("org_quarantine")
    ingest_documents(payloads(spark, tables_dir), target, quarantine)
    return spark.table(target)


def members(docs: DataFrame) -> DataFrame:
    """One row per member of every team of every department, with 1-based
    positions. NULL or empty arrays give no rows at their level."""
    depts = docs.select(
        "payload_id", "company", "location", F.posexplode("departments").alias("dept_pos", "dept")
    )
    teams = depts.select("*", F.posexplode("dept.teams").alias("team_pos", "team"))
    people = teams.select("*", F.posexplode("team.members").alias("member_pos", "member"))
    return people.select(
        "payload_id",
        "company",
        "location",
        F.col("dept.name").alias("department"),
        F.col("team.name").alias("team"),
        F.col("member.id").alias("member_id"),
        F.col("member.name").alias("member_name"),
        F.col("member.role").alias("role"),
        F.col("member.skills").alias("skills"),
        (F.col("dept_pos") + 1).cast("int").alias("dept_pos"),
        (F.col("team_pos") + 1).cast("int").alias("team_pos"),
        (F.col("member_pos") + 1).cast("int").alias("member_pos"),
    )


def flatten_org_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per team member of every parsed document, re-sent ones included."""
    return members(parsed_documents(payloads(spark, tables_dir)))


def org_skill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members holding each skill, per company, over all documents."""
    m = members(parsed_documents(payloads(spark, tables_dir))).where(F.col("member_id").isNotNull())
    skills = m.select("company", "member_id", F.explode("skills").alias("skill")).where(F.col("skill").isNotNull())
    return skills.groupBy("company", "skill").agg(F.count_distinct("member_id").alias("members"))


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members, teams and payloads per department of each company;
    departments without members still appear."""
    docs = parsed_documents(payloads(spark, tables_dir))
    depts = docs.select("payload_id", "company", F.explode("departments").alias("dept"))
    teams = depts.select("payload_id", "company", "dept.name", F.explode_outer("dept.teams").alias("team"))
    rows = teams.select(
        "payload_id",
        "company",
        F.col("name").alias("department"),
        F.col("team.name").alias("team_name"),
        F.explode_outer("team.members").alias("member"),
    )
    return rows.groupBy("company", "department").agg(
        F.count_distinct("member.id").alias("members"),
        F.count_distinct("team_name").alias("teams"),
        F.count_distinct("payload_id").alias("payloads"),
    )


def duplicate_org_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies delivered more than once, byte for byte, with their payloads.

    Bodies are first grouped by their SHA-256 digest, which needs no body in
    the shuffle; only the rows of digests seen twice or more are then grouped
    by the full body, so equality is exact. The semi-join against the (small)
    set of repeated digests becomes a broadcast at run time when adaptive
    execution measures it under the broadcast threshold.
    """
    raw = payloads(spark, tables_dir).withColumn("digest", F.sha2("body", 256))
    repeated = raw.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("digest")
    candidates = raw.join(repeated, "digest", "left_semi")
    return (
        candidates.groupBy("digest", "body")
        .agg(
            F.min("payload_id").alias("first_payload_id"),
            F.sort_array(F.collect_list("payload_id")).alias("payload_ids"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
        )
        .where("copies >= 2")
        .select("first_payload_id", "payload_ids", "copies", "first_received_at")
    )
