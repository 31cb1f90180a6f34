"""Loading DataFrames into catalog tables.

Three materialisations, as a warehouse load tool offers them:

* ``replace_table`` - full refresh;
* ``append_table``  - insert every row, creating the table on the first run;
* ``merge_table``   - update rows whose key matches, insert the rest, delete
  nothing.

Tables are plain Parquet catalog tables. A refresh or a merge writes the new
contents to a staging table first and swaps it in afterwards, so a failed
write leaves the old rows in place and a job may read the table it replaces.
If a run is stopped in the middle of a swap, the next load puts the old version
back before it starts. Table properties (which hold classification tags) and
partition columns are carried across the swap.

Every load can record one row in a load log (``record_load``): table, load id,
commit time, mode and rows added. The row count comes from an ``observe`` on
the write itself, so the data is scanned once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("added_rows", T.LongType()),
    ]
)


#: Marks the old version of a table during a swap; the time of the swap follows.
ASIDE = "__old_"
#: Partition column, and property with the number of buckets, of tables that merge by bucket.
BUCKET = "merge_bucket"
LIST_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


class MergeConflict(ValueError):
    """Several source rows would update the same target row."""


# --------------------------------------------------------------------------- names


def split_name(table: str) -> tuple[str | None, str]:
    """Split ``db.table`` (backticks allowed) into its parts."""
    parts = [p.strip("`") for p in table.replace("`.`", "\x00").replace(".", "\x00").split("\x00")]
    if len(parts) == 1:
        return None, parts[0]
    return parts[-2], parts[-1]


def quoted(table: str) -> str:
    db, name = split_name(table)
    return f"`{db}`.`{name}`" if db else f"`{name}`"


def sibling(table: str, suffix: str) -> str:
    db, name = split_name(table)
    return quoted(f"{db}.{name}{suffix}" if db else f"{name}{suffix}")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether there is such a table. One that a stopped swap has set aside is
    put back first."""
    if spark.catalog.tableExists(quoted(table)):
        return True
    db, name = split_name(table)
    within = f" IN `{db}`" if db else ""
    aside = spark.sql(f"SHOW TABLES{within} LIKE {_literal(name + ASIDE + '*')}").collect()
    if not aside:
        return False
    newest = max(r["tableName"] for r in aside)
    spark.sql(f"ALTER TABLE {sibling(table, newest[len(name):])} RENAME TO {quoted(table)}")
    return True


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(quoted(table)) if c.isPartition]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """User-set table properties (classification tags live here)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quoted(table)}").collect()
    return {r["key"]: r["value"] for r in rows if not r["key"].startswith(("transient_", "spark.sql."))}


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def set_table_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    if not properties:
        return
    pairs = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in sorted(properties.items()))
    spark.sql(f"ALTER TABLE {quoted(table)} SET TBLPROPERTIES ({pairs})")


# --------------------------------------------------------------------------- helpers


def _count_observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _partitions_in_folders(spark: SparkSession):
    """Tables made here find their partitions in their folder. Listed in the catalog,
    partitions would keep their old places when a swap renames the table."""
    return _setting(spark, LIST_PARTITIONS, "false")


def _write_new(df: DataFrame, table: str, partition_by: Sequence[str] | None = None) -> None:
    with _partitions_in_folders(df.sparkSession):
        df.write.format("parquet").mode("errorifexists").partitionBy(*partition_by or []).saveAsTable(quoted(table))


def create_table(
    spark: SparkSession, table: str, schema: T.StructType, partition_by: Sequence[str], location: str | None = None
) -> None:
    """Create an empty partitioned table unless there is one. With ``location`` it holds what
    lies in that folder."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = f" LOCATION {_literal(location)}" if location else ""
    with _partitions_in_folders(spark):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}){place}"
        )


def _swap_in(spark: SparkSession, staging: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` by ``staging``; the old version is dropped last."""
    set_table_properties(spark, staging, properties)
    old = sibling(table, f"{ASIDE}{time.time_ns():020d}")
    spark.sql(f"ALTER TABLE {quoted(table)} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {quoted(staging)} RENAME TO {quoted(table)}")
    spark.sql(f"DROP TABLE {old}")
    # readers resolve the name afresh, not through a cached file listing
    spark.catalog.refreshTable(quoted(table))


def aligned_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, typed NULL where missing."""
    have = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name = have.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


# --------------------------------------------------------------------------- loads


def evolve_schema(df: DataFrame, table: str) -> list[str]:
    """Add the columns of ``df`` that ``table`` lacks; return their names.

    Existing rows read NULL in the new columns. Columns the DataFrame lacks are
    kept in the table.
    """
    spark = df.sparkSession
    existing = {f.name.lower() for f in spark.table(quoted(table)).schema.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quoted(table)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(quoted(table))
    return [f.name for f in new]


def replace_table(
    df: DataFrame,
    table: str,
    properties: dict[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> int:
    """Full refresh: the table holds exactly the rows of ``df`` afterwards.

    Without ``partition_by`` an existing table keeps its partition columns.
    Returns the number of rows written.
    """
    spark = df.sparkSession
    counted, obs = _count_observed(df)
    staging = sibling(table, f"__staging_{uuid.uuid4().hex[:8]}")
    if not table_exists(spark, table):
        if not properties:
            _write_new(counted, table, partition_by)
            return _observed_rows(obs)
        # a table never shows without its properties
        _write_new(counted, staging, partition_by)
        set_table_properties(spark, staging, properties)
        spark.sql(f"ALTER TABLE {staging} RENAME TO {quoted(table)}")
        return _observed_rows(obs)
    kept = table_properties(spark, table)
    kept.update(properties or {})
    if partition_by is None:
        partition_by = [c for c in partition_columns(spark, table) if c in df.columns]
    _write_new(counted, staging, partition_by)
    _swap_in(spark, staging, table, kept)
    return _observed_rows(obs)


def append_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None) -> int:
    """Insert every row of ``df``; no de-duplication.

    Creates the table on the first run. Columns the table lacks are added
    first (``evolve_schema``); columns ``df`` lacks are written as NULL.
    Returns the number of rows appended.
    """
    spark = df.sparkSession
    counted, obs = _count_observed(df)
    if not table_exists(spark, table):
        _write_new(counted, table, partition_by)
        return _observed_rows(obs)
    evolve_schema(df, table)
    target_schema = spark.table(quoted(table)).schema
    writer = aligned_to(counted, target_schema).write.format("parquet").mode("append")
    writer.partitionBy(*partition_columns(spark, table)).saveAsTable(quoted(table))
    return _observed_rows(obs)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` into the partitions that its rows belong to; what they held before is
    replaced, and all others stay as they are.

    With a partition for each run of a load, runs append to the table, and a run that was
    stopped can be repeated without leaving rows twice. Creates the table on the first run
    and adds columns that it lacks.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        evolve_schema(df, table)
    else:
        create_table(spark, table, df.schema, partition_by)
    aligned = aligned_to(df, spark.table(quoted(table)).schema)
    with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        aligned.write.mode("overwrite").insertInto(quoted(table))
    spark.catalog.refreshTable(quoted(table))


def _any_null(prefix: str, keys: Sequence[str]):
    return reduce(lambda x, y: x | y, [F.col(f"`{prefix}{k}`").isNull() for k in keys])


def _bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*(F.col(f"`{k}`") for k in keys)), F.lit(buckets)).cast("int").alias(BUCKET)


def merge_table(source: DataFrame, table: str, keys: Sequence[str], buckets: int | None = None) -> int:
    """Upsert ``source`` into ``table`` by ``keys``.

    * a source row whose key matches a target row replaces every column it
      carries, NULLs included; target-only columns keep their values;
    * other source rows are inserted; nothing is deleted;
    * NULL keys never match, so such rows are always inserted;
    * several source rows matching one target row raise ``MergeConflict`` and
      leave the table unchanged;
    * new source columns are added to the table first.

    The merged table is written to staging and swapped in, keeping the table
    properties. A table that is created with ``buckets`` is partitioned by a hash of its
    keys (column ``merge_bucket``); later merges then read and rewrite only the buckets that
    the source's keys fall into. Returns the number of source rows.
    """
    spark = source.sparkSession
    keys = list(keys)
    if not table_exists(spark, table):
        if not buckets:
            return replace_table(source, table)
        create_table(spark, table, T.StructType([*source.schema.fields, T.StructField(BUCKET, T.IntegerType())]), [BUCKET])
        set_table_properties(spark, table, {BUCKET: str(buckets)})

    target = spark.table(quoted(table))
    buckets = int(table_properties(spark, table).get(BUCKET, 0))
    if buckets:
        source = source.select("*", _bucket(keys, buckets))
        touched = [r[0] for r in source.select(BUCKET).distinct().collect()]  # at most as many as there are buckets
        target = target.where(F.col(BUCKET).isin(touched))
    not_null = reduce(lambda x, y: x & y, [F.col(f"`{k}`").isNotNull() for k in keys])
    repeated = source.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    if not repeated.join(target.select(*keys), keys, "left_semi").isEmpty():
        raise MergeConflict(f"several source rows match one row of {table} on {keys}")

    source_cols = [f.name for f in source.schema.fields]
    target_cols = [f.name for f in target.schema.fields]
    lower_target = {c.lower() for c in target_cols}
    out_cols = target_cols + [c for c in source_cols if c.lower() not in lower_target]

    # Rows with a NULL key can never match: they bypass the join instead of
    # all hashing into one partition of its shuffle.
    s_all = source.select(*[F.col(f"`{c}`").alias(f"s__{c}") for c in source_cols], F.lit(True).alias("s__present"))
    t_all = target.select(*[F.col(f"`{c}`").alias(f"t__{c}") for c in target_cols])
    s_null_key = _any_null("s__", keys)
    t_null_key = _any_null("t__", keys)
    s, s_unkeyed = s_all.where(~s_null_key), s_all.where(s_null_key)
    t, t_unkeyed = t_all.where(~t_null_key), t_all.where(t_null_key)
    cond = reduce(lambda x, y: x & y, [t[f"`t__{k}`"] == s[f"`s__{k}`"] for k in keys])
    joined = t.join(s, cond, "full_outer")
    unkeyed = t_unkeyed.select(
        *t_unkeyed.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in s_all.schema.fields]
    ).unionByName(
        s_unkeyed.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in t_all.schema.fields], *s_unkeyed.columns)
    )
    joined = joined.unionByName(unkeyed)
    src_lookup = {c.lower(): c for c in source_cols}
    tgt_lookup = {c.lower(): c for c in target_cols}
    present = F.col("s__present").isNotNull()
    exprs = []
    for c in out_cols:
        sc, tc = src_lookup.get(c.lower()), tgt_lookup.get(c.lower())
        if sc is not None and tc is not None:
            dtype = target.schema[tc].dataType
            e = F.when(present, F.col(f"`s__{sc}`").cast(dtype)).otherwise(F.col(f"`t__{tc}`"))
        elif sc is not None:
            e = F.col(f"`s__{sc}`")
        else:
            e = F.col(f"`t__{tc}`")
        exprs.append(e.alias(c))
    obs = Observation(f"merge_{uuid.uuid4().hex}")
    merged = joined.select(*exprs, present.alias("s__present")).observe(
        obs, F.count_if(F.col("s__present")).alias("rows")
    ).drop("s__present")

    if buckets:
        replace_partitions(merged, table, [BUCKET])
        return _observed_rows(obs)
    kept = table_properties(spark, table)
    staging = sibling(table, f"__staging_{uuid.uuid4().hex[:8]}")
    _write_new(merged, staging, partition_columns(spark, table))
    _swap_in(spark, staging, table, kept)
    return _observed_rows(obs)


# --------------------------------------------------------------------------- load log


def record_load(
    spark: SparkSession,
    log_table: str,
    table_name: str,
    mode: str,
    added_rows: int,
    at: dt.datetime | None = None,
    load_id: str | None = None,
) -> None:
    """Append one row to the load log, creating it on first use."""
    at = at or dt.datetime.now(dt.timezone.utc)
    row = [(table_name, load_id or uuid.uuid4().hex, at, mode, int(added_rows))]
    append_table(spark.createDataFrame(row, LOAD_LOG_SCHEMA), log_table)


def load_log(spark: SparkSession, log_table: str) -> DataFrame:
    """The load log as a DataFrame (empty when no load was recorded)."""
    if not table_exists(spark, log_table):
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return spark.table(quoted(log_table))
