"""Streaming versions of the ingest jobs.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder (so a restart neither skips nor repeats
input), and writes through an exactly-once epoch-folder sink. ``run`` starts a
query and waits until every file present has been processed
(``availableNow``); a scheduler can call it repeatedly, or use ``start`` for a
continuously running query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.columns import utc_day, utc_month, vendor_of
from loadwright.operators.audit import AUDIT_SCHEMA, LOAD_STAMP, audit_names
from loadwright.operators.loads import quoted, replace_partitions, replace_table, table_exists, table_properties
from loadwright.operators.versions import latest_per_key
from loadwright.plans.dispense_reports import STATUS_COLUMNS, STATUS_ORDER
from loadwright.plans.org_documents import with_parsed
from loadwright.streaming.sinks import read_epochs, register_table, write_epoch, stream_id

STREAM_LOG_SCHEMA = T.StructType(
    [
        T.StructField("epoch_id", T.LongType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def arriving(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files that land in ``landing`` (any depth)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append", available_now: bool = True) -> None:
    """Run ``sink(batch_df, epoch_id)`` for every micro-batch; with
    ``available_now`` process what has arrived and stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------- append


def append_sink(staging_base: str, log_base: str, staging_table: str | None = None, log_table: str | None = None):
    """Micro-batch sink: append the rows unchanged and log rows per batch. The
    folders are registered as catalog tables on the first micro-batch."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        from pyspark.sql import Observation

        obs = Observation(f"epoch_{epoch_id}")
        write_epoch(batch.observe(obs, F.count(F.lit(1)).alias("rows")), staging_base, epoch_id)
        rows = int(obs.get.get("rows", 0) or 0)
        log = spark.createDataFrame([(int(epoch_id), rows, dt.datetime.now(dt.timezone.utc))], STREAM_LOG_SCHEMA)
        write_epoch(log, log_base, epoch_id)
        if staging_table:
            register_table(spark, staging_table, staging_base, batch.schema)
        if log_table:
            register_table(spark, log_table, log_base, STREAM_LOG_SCHEMA)

    return sink


def stream_append(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    base: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    staging_table: str | None = None,
    log_table: str | None = None,
) -> DataFrame:
    """Append arriving rows to the staging folder ``base``/rows, logging rows
    per micro-batch under ``base``/log. Returns the staging rows."""
    sink = append_sink(f"{base}/rows", f"{base}/log", staging_table, log_table)
    run(arriving(spark, landing, schema, files_per_batch), checkpoint, sink)
    for table in filter(None, (staging_table, log_table)):
        if table_exists(spark, table):  # the sink ran in the stream's own session
            spark.catalog.refreshTable(quoted(table))
    return read_epochs(spark, f"{base}/rows", schema)


# --------------------------------------------------------------------------- upsert

EPOCH_PROPERTY = "stream.last_epoch"


def ranked_upsert(batch: DataFrame, table: str, key: str, order: list[str], epoch_id: int) -> None:
    """Upsert a micro-batch so that a row never replaces a higher-ranked one:
    the table becomes the top-ranked row per key over its rows and the batch;
    NULL-key rows are kept, each once. The query's id and epoch are stored with
    the table, so a replayed epoch is skipped and a new checkpoint's are not."""
    spark = batch.sparkSession
    if table_exists(spark, table):
        stream, _, last = (table_properties(spark, table).get(EPOCH_PROPERTY) or "").partition(":")
        if stream == stream_id(spark) and int(last) >= epoch_id:
            return
        both = spark.table(quoted(table)).unionByName(batch.select(*spark.table(quoted(table)).columns))
    else:
        both = batch
    keyed = latest_per_key(both.where(F.col(key).isNotNull()), [key], order)
    merged = keyed.unionByName(both.where(F.col(key).isNull()))
    replace_table(merged, table, properties={EPOCH_PROPERTY: f"{stream_id(spark)}:{epoch_id}"})


def stream_status_upsert_job(spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``table`` holding the top-ranked status row per dispense id."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        ranked_upsert(batch.select(*STATUS_COLUMNS), table, "dispense_id", STATUS_ORDER, epoch_id)

    run(arriving(spark, landing, schema, files_per_batch), checkpoint, sink)
    # the sink ran in the stream's own session: drop this session's cached listing
    spark.catalog.refreshTable(quoted(table))
    return spark.table(quoted(table))


# --------------------------------------------------------------------------- windowed counts

HOURLY_SCHEMA = "hour_start timestamp, vendor string, rows bigint, total_amount decimal(23,2)"


def hourly_counts(batch: DataFrame) -> DataFrame:
    """Hourly rows and amounts per vendor by event time, of one micro-batch."""
    return (
        batch.groupBy(F.window("dispensed_at", "1 hour").alias("w"), vendor_of("source").alias("vendor"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(23,2)").alias("total_amount"))
        .select(F.col("w.start").alias("hour_start"), "vendor", "rows", "total_amount")
    )


def add_up_hours(spark: SparkSession, base: str, table: str, months: list) -> None:
    """Bring the hours of some months (their first days) up to date in ``table``; other months
    are not touched."""
    if not months:
        return
    # the bounds reach the scan, which then skips files of other times
    month = utc_month("hour_start")
    first, last = (F.lit(m).cast("timestamp") for m in (min(months), max(months)))
    near = F.col("hour_start").between(first - F.expr("INTERVAL 1 DAY"), last + F.expr("INTERVAL 32 DAYS"))
    parts = read_epochs(spark, base, HOURLY_SCHEMA).where(near & month.isin(months))
    totals = parts.groupBy("hour_start", "vendor").agg(
        F.sum("rows").alias("rows"), F.sum("total_amount").cast("decimal(23,2)").alias("total_amount")
    )
    # a month's hours and vendors are few: one file
    replace_partitions(totals.withColumn("month", month).repartition("month"), table, ["month"])


def stream_hourly_counts_job(
    spark: SparkSession, landing: str, schema: T.StructType, base: str, checkpoint: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain hourly counts per vendor in ``table``. Each micro-batch appends its own counts
    and sums below ``base``; then the months that it touched are added up anew. No state is kept
    and no watermark is needed, so a row counts however late it arrives."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        counts = hourly_counts(batch)
        write_epoch(counts, base, epoch_id)
        months = counts.select(utc_month("hour_start").alias("month")).distinct().collect()  # few, even with late rows
        add_up_hours(batch.sparkSession, base, table, [r["month"] for r in months if r["month"]])

    run(arriving(spark, landing, schema, files_per_batch), checkpoint, sink)
    if not table_exists(spark, table):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    spark.catalog.refreshTable(quoted(table))
    return spark.table(quoted(table)).select("hour_start", "vendor", "rows", "total_amount")


# --------------------------------------------------------------------------- documents


def stream_parse_documents(
    spark: SparkSession, landing: str, schema: T.StructType, base: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse arriving structure documents into ``base``/documents and
    quarantine the rest into ``base``/quarantine, exactly once."""
    from loadwright.plans.org_documents import ORG_DOCUMENT

    parsed_schema = T.StructType([T.StructField("payload_id", T.LongType())] + ORG_DOCUMENT.fields)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        checked = with_parsed(batch)
        write_epoch(
            checked.where("parsed").select("payload_id", "doc.company", "doc.location", "doc.departments"),
            f"{base}/documents",
            epoch_id,
        )
        write_epoch(checked.where(~F.col("parsed")).select("payload_id", "file_name"), f"{base}/quarantine", epoch_id)

    run(arriving(spark, landing, schema, files_per_batch), checkpoint, sink)
    return read_epochs(spark, f"{base}/documents", parsed_schema)


# --------------------------------------------------------------------------- audited CSV rows


def stream_audited(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    base: str,
    checkpoint: str,
    run_name: str,
    schema_name: str,
    model_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stamp each micro-batch with its load time (its latest arrival), count
    the target's rows of that day, append the batch, and write one audit row
    per micro-batch. Returns the audit rows."""
    _, vendor = audit_names(schema_name)
    target_schema = T.StructType(schema.fields + [T.StructField(LOAD_STAMP, T.TimestampType())])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark_ = batch.sparkSession
        at = batch.agg(F.max("received_at")).first()[0]
        if at is None:
            return
        target = read_epochs(spark_, f"{base}/target", target_schema)
        # earlier epochs only: a replayed epoch must not count its own rows
        from loadwright.streaming.sinks import epoch_folder

        day = F.lit(at).cast("timestamp")
        same_day = target.where(utc_day(LOAD_STAMP) == utc_day(day)).where(
            ~F.input_file_name().contains(epoch_folder("", epoch_id, stream_id(spark_)).lstrip("/"))
        )
        target_count = same_day.count()
        from pyspark.sql import Observation

        obs = Observation(f"audit_{epoch_id}")
        stamped = batch.withColumn(LOAD_STAMP, day).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_epoch(stamped, f"{base}/target", epoch_id)
        source_count = int(obs.get.get("rows", 0) or 0)
        audit = spark_.createDataFrame(
            [(run_name, vendor, model_name, source_count, f"{schema_name}.{model_name}", at, target_count)], AUDIT_SCHEMA
        )
        write_epoch(audit, f"{base}/audit", epoch_id)

    run(arriving(spark, landing, schema, files_per_batch), checkpoint, sink)
    return read_epochs(spark, f"{base}/audit", AUDIT_SCHEMA)
