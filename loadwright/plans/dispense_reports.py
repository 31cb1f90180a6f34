"""Reports over the vendor dispense feed and the dispense status history.

Conventions shared by the jobs:

* a feed row's vendor is its ``source`` trimmed and lower-cased; a NULL source
  is a vendor group of its own;
* the latest version of a dispense, per (id, vendor), is the row with the
  newest ``received_at``, then the larger ``batch_id``, then the larger
  ``file_name``;
* the current status of a dispense id is its status row with the newest
  ``updated_at``, then the higher ``status_id``, then the greater label in
  byte order (NULL lowest);
* days, months and hours are UTC.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write a table return the table as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import (
    MICROS_PER_HOUR,
    hours_between,
    normalized,
    utc_day,
    utc_month,
    vendor_of,
)
from loadwright.operators.loads import replace_table
from loadwright.operators.tags import CLASSIFICATION, tag_table
from loadwright.operators.versions import latest_per_key
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

FEED_ORDER = ["received_at", "batch_id", "file_name"]
STATUS_ORDER = ["updated_at", "status_id", "status"]

# Status codes and their labels, in code order.
STATUS_CODES = [
    (10, "received"),
    (20, "in review"),
    (25, "awaiting authorization"),
    (30, "filled"),
    (40, "shipped"),
    (90, "cancelled"),
]
SHIPPED_CODE = 40

COPIES_PER_BLOCK = 100_000

FEED_COLUMNS = [
    "id", "source", "store_code", "dispense_type", "product_code", "quantity", "amount",
    "dispensed_at", "received_at", "batch_id", "file_name", "note",
]
STATUS_COLUMNS = ["dispense_id", "status", "status_id", "status_date", "updated_at"]


def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dispense_feed")


def status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dispense_status")


# Columns that decide between versions tied on FEED_ORDER (re-sent copies
# that differ by an injected NULL or a case change), compared in this order
# with NULL lowest. ``note`` decides last, so reports that do not need it can
# leave it unread and still pick the same version.
FEED_TIE_BREAK = ["source", "store_code", "dispense_type", "product_code", "quantity", "amount", "dispensed_at"]


def latest_dispenses(feed: DataFrame, with_note: bool = True) -> DataFrame:
    """Latest version of each (id, vendor); rows with a NULL id are left out.
    Columns: the feed columns, then ``vendor`` (without ``note`` when
    ``with_note`` is False, which keeps the scan from reading it)."""
    columns = FEED_COLUMNS if with_note else [c for c in FEED_COLUMNS if c != "note"]
    keyed = feed.select(*columns).where(F.col("id").isNotNull()).withColumn("vendor", vendor_of("source"))
    return latest_per_key(keyed, ["id", "vendor"], FEED_ORDER + FEED_TIE_BREAK)


def current_statuses(status: DataFrame) -> DataFrame:
    """Per non-NULL dispense_id: its number of status rows and its current row.
    Columns: dispense_id, status_rows, label (as given), status_id, status_at."""
    packed = F.struct(*[F.col(c) for c in STATUS_ORDER], F.col("status_date"))
    return (
        status.where(F.col("dispense_id").isNotNull())
        .groupBy("dispense_id")
        .agg(F.count(F.lit(1)).alias("status_rows"), F.max(packed).alias("cur"))
        .select(
            "dispense_id",
            "status_rows",
            F.col("cur.status").alias("label"),
            F.col("cur.status_id").alias("status_id"),
            F.col("cur.updated_at").alias("status_at"),
        )
    )


def status_label(code) -> F.Column:
    """Label of a known status code, NULL for any other code."""
    expr = None
    for number, label in STATUS_CODES:
        expr = (F.when(code == number, F.lit(label)) if expr is None else expr.when(code == number, F.lit(label)))
    return expr


# --------------------------------------------------------------------------- feed versions


def dedupe_dispense_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the feed to the latest version of each dispense per vendor and
    write it; exact copies collapse, corrections replace earlier versions,
    and two vendors sharing an id stay two rows."""
    latest = latest_dispenses(feed_table(spark, tables_dir))
    table = new_workspace(spark, "dedupe_dispense_feed").table("dispense_latest")
    replace_table(latest, table)
    return spark.table(table)


def daily_dispense_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dispense count, amount, quantity and returns per vendor, counting
    each dispense once in its latest version."""
    latest = latest_dispenses(feed_table(spark, tables_dir), with_note=False)
    return latest.groupBy(utc_day("dispensed_at").alias("dispense_day"), "vendor").agg(
        F.count(F.lit(1)).alias("dispenses"),
        F.sum("amount").cast("decimal(23,2)").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
        F.count_if(normalized("dispense_type") == "return_to_stock").alias("returns"),
    )


def store_dispense_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dispenses per store (latest versions) and the store's share of
    the month. The heavy mail-order store is reduced by the partial aggregate
    before the shuffle; the share window runs over the small per-store table."""
    latest = latest_dispenses(feed_table(spark, tables_dir), with_note=False)
    per_store = latest.groupBy("store_code", utc_month("dispensed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("dispenses"),
        F.sum("amount").cast("decimal(23,2)").alias("total_amount"),
    )
    month_total = F.sum("dispenses").over(Window.partitionBy("month"))
    return per_store.withColumn("share", F.col("dispenses") / month_total)


def takes_several_values(c: str) -> F.Column:
    """Aggregate: the column takes more than one value in the group, NULL
    counting as a value."""
    differ = F.coalesce(F.min(c) != F.max(c), F.lit(False))
    return differ | ((F.count_if(F.col(c).isNull()) > 0) & (F.count(c) > 0))


def vendor_correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispenses a vendor delivered again with different content, with the
    content columns that changed. Re-sent identical rows are not corrections.

    Two aggregates: the first collapses identical contents (partially, before
    its shuffle), the second compares the distinct contents of a dispense.
    """
    content = ["store_code", "dispense_type", "product_code", "quantity", "amount", "dispensed_at", "note"]
    feed = feed_table(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("vendor", vendor_of("source"))
    contents = feed.groupBy("id", "vendor", *content).agg(
        F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    )
    changed = []
    for c in content:
        # more than one value, NULL counting as a value
        changed.append(
            takes_several_values(c).alias(f"chg_{c}")
        )
    per_dispense = contents.groupBy("id", "vendor").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_received_at"),
        F.max("hi").alias("last_received_at"),
        *changed,
    )
    names = sorted(content)
    changed_columns = F.array_compact(F.array(*[F.when(F.col(f"chg_{c}"), F.lit(c)) for c in names]))
    return per_dispense.where(F.col("versions") >= 2).select(
        "id", "vendor", "versions", "first_received_at", "last_received_at",
        changed_columns.alias("changed_columns"),
    )


def cross_vendor_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispense ids used by more than one vendor, with those vendors."""
    feed = feed_table(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("vendor", vendor_of("source"))
    return (
        feed.where(F.col("vendor").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("vendor")).alias("vendors"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("vendors") >= 2)
    )


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and arrival day: rows, rows more than 48 hours late, and the
    worst delay in hours."""
    feed = feed_table(spark, tables_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("dispensed_at")
    return feed.groupBy(vendor_of("source").alias("vendor"), utc_day("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(48 * MICROS_PER_HOUR)).alias("late_rows"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def vendor_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delivery lag per vendor: how long rows take from dispensing to
    arrival. Every delivered row counts, copies included (each copy is a
    delivery). Month is the UTC month of arrival; the median and 90th
    percentile of the lag come from a Greenwald-Khanna sketch (rank error at
    most 1/10000 of the count), the mean, maximum and late share (more than
    48 hours) are exact."""
    feed = feed_table(spark, tables_dir)
    lag = hours_between("dispensed_at", "received_at")
    q = F.percentile_approx(lag, [0.5, 0.9], 10000)
    return feed.groupBy(vendor_of("source").alias("vendor"), utc_month("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(lag).alias("mean_lag_hours"),
        q[0].alias("p50_lag_hours"),
        q[1].alias("p90_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
        (F.count_if(lag > 48) / F.count(F.lit(1))).alias("late_share"),
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL rows and exact distinct values of every feed column. Each
    column is read and counted on its own, so no row is copied per column."""
    feed = feed_table(spark, tables_dir)

    def profile(c: str) -> DataFrame:
        values = feed.groupBy(F.col(f"`{c}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
        return values.agg(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.coalesce(nulls, F.lit(0)).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )

    return reduce(DataFrame.unionByName, [profile(c) for c in feed.columns])


# --------------------------------------------------------------------------- statuses


def orphan_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows naming dispenses no vendor delivered, per dispense id."""
    status = status_table(spark, tables_dir)
    feed_ids = feed_table(spark, tables_dir).where(F.col("id").isNotNull()).select(F.col("id").alias("dispense_id")).distinct()
    per_id = status.where(F.col("dispense_id").isNotNull()).groupBy("dispense_id").agg(
        F.count(F.lit(1)).alias("status_rows"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )
    return per_id.join(feed_ids, "dispense_id", "left_anti")


def dispense_fulfilment_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from the earliest dispensing to the first shipped status, per
    delivered dispense id with a shipped status."""
    status = status_table(spark, tables_dir)
    shipped = (
        status.where(
            F.col("dispense_id").isNotNull()
            & (
                (F.col("status_id") == SHIPPED_CODE)
                | (F.col("status_id").isNull() & (normalized("status") == "shipped"))
            )
        )
        .groupBy("dispense_id")
        .agg(F.min("updated_at").alias("first_shipped_at"))
    )
    dispensed = (
        feed_table(spark, tables_dir)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("dispensed_at").alias("dispensed_at"))
    )
    return dispensed.join(shipped, dispensed["id"] == shipped["dispense_id"], "inner").select(
        "id", "dispensed_at", "first_shipped_at",
        hours_between("dispensed_at", "first_shipped_at").alias("hours_to_ship"),
    )


def status_transition_counts(spark: SparkSession, tables_dir: str, hot_threshold: int | None = None) -> DataFrame:
    """How often each status label follows another within a dispense.

    Exact copies count once (removed by an aggregate, map-side first). The
    ordered pairs come from ``consecutive_pairs``, which splits a dispense
    with very many status rows across tasks instead of ordering it in one.
    """
    from loadwright.operators.sequences import DEFAULT_HOT_THRESHOLD, consecutive_pairs

    status = status_table(spark, tables_dir).where(F.col("dispense_id").isNotNull())
    rows = status.dropDuplicates().select(
        "dispense_id", "updated_at", "status_id", normalized("status").alias("label")
    )
    # rows per id before copies are removed: an upper bound, one cheap aggregate
    sizes = status.groupBy("dispense_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = consecutive_pairs(
        rows, "dispense_id", ["updated_at", "status_id"], "label", hot_threshold or DEFAULT_HOT_THRESHOLD, sizes
    )
    return pairs.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def current_dispense_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivered dispense id: its vendors, first arrival, current
    status and number of status rows."""
    feed = feed_table(spark, tables_dir).where(F.col("id").isNotNull())
    per_id = feed.groupBy("id").agg(
        F.size(F.collect_set(vendor_of("source"))).cast("bigint").alias("vendors"),
        F.min("received_at").alias("first_received_at"),
    )
    cur = current_statuses(status_table(spark, tables_dir))
    joined = per_id.join(cur, per_id["id"] == cur["dispense_id"], "left")
    return joined.select(
        "id",
        "vendors",
        "first_received_at",
        normalized("label").alias("status"),
        "status_id",
        "status_at",
        F.coalesce(F.col("status_rows"), F.lit(0).cast("bigint")).alias("status_rows"),
    )


def validated_status_rows(status: DataFrame, feed: DataFrame) -> DataFrame:
    """Every status row with the list of rules it fails, in rule order.

    Identical rows are grouped first (partially, before the shuffle), checked
    once, and expanded back to one row per copy; every copy after the first
    carries 'repeated'. A hot group of copies therefore never has to sit in one
    task's memory.
    """
    grouped = status.groupBy(*STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    feed_ids = feed.where(F.col("id").isNotNull()).select(F.col("id").alias("known_id")).distinct()
    flagged = grouped.join(feed_ids, grouped["dispense_id"] == feed_ids["known_id"], "left")
    expected = status_label(F.col("status_id"))
    label = normalized("status")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("dispense_id").isNull(), F.lit("missing_key")),
            F.when(F.col("dispense_id").isNotNull() & F.col("known_id").isNull(), F.lit("unknown_dispense")),
            F.when(expected.isNull(), F.lit("unknown_code")),
            F.when(expected.isNotNull() & (label.isNull() | (label != expected)), F.lit("label_mismatch")),
            F.when(~F.col("status_date").eqNullSafe(utc_day("updated_at")), F.lit("date_mismatch")),
        )
    )
    # copies are expanded in blocks, which are dealt out over all tasks first
    block = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"), F.lit(COPIES_PER_BLOCK).cast("bigint")))
    blocks = flagged.select(*STATUS_COLUMNS, reasons.alias("base"), "copies", block.alias("start"))
    blocks = blocks.repartition(*STATUS_COLUMNS, "start")
    copy_no = F.explode(F.sequence("start", F.least("copies", F.col("start") + COPIES_PER_BLOCK - 1))).alias("copy_no")
    expanded = blocks.select(*STATUS_COLUMNS, "base", copy_no)
    repeated = F.when(F.col("copy_no") > 1, F.array(F.lit("repeated"))).otherwise(F.array().cast("array<string>"))
    return expanded.select(*STATUS_COLUMNS, F.concat("base", repeated).alias("reasons"))


def validate_dispense_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every status row against the feed and the code list; clean rows go
    to a validated table, the others to quarantine with their reasons."""
    checked = validated_status_rows(status_table(spark, tables_dir), feed_table(spark, tables_dir))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    ws = new_workspace(spark, "validate_dispense_status")
    clean, quarantine = ws.table("status_validated"), ws.table("status_quarantine")
    try:
        replace_table(checked.where(F.size("reasons") == 0), clean)
        replace_table(checked.where(F.size("reasons") > 0), quarantine)
    finally:
        checked.unpersist()
    return spark.table(clean).unionByName(spark.table(quarantine))


# --------------------------------------------------------------------------- facts


def sales_fact_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dispense and vendor in its latest version, with the current
    status of its id; replaces the fact table."""
    latest = latest_dispenses(feed_table(spark, tables_dir), with_note=False)
    cur = current_statuses(status_table(spark, tables_dir))
    fact = latest.join(cur, latest["id"] == cur["dispense_id"], "left").select(
        "id", "vendor", "store_code", "dispense_type", "amount", "dispensed_at",
        normalized("label").alias("status"), "status_id", "status_at",
    )
    table = new_workspace(spark, "sales_fact_current").table("sales_fact_current")
    replace_table(fact, table)
    return spark.table(table)


def enrich(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str) -> DataFrame:
    """Left outer equi-join that keeps both key columns; repeated lookup keys
    multiply rows. Rows with a NULL key cannot match, so they bypass the
    shuffle and are padded with NULLs directly instead of piling into the
    single partition that NULL hashes to."""
    keyed = facts.where(F.col(fact_key).isNotNull())
    unkeyed = facts.where(F.col(fact_key).isNull())
    joined = keyed.join(lookup, keyed[fact_key] == lookup[lookup_key], "left")
    padded = unkeyed.select(
        *[F.col(f"`{c}`") for c in facts.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema.fields],
    )
    return joined.unionByName(padded)


def union_feeds(*feeds: DataFrame, by_name: bool = False) -> DataFrame:
    """UNION ALL of vendor feeds: copies kept. ``by_name`` lines columns up by
    name and pads columns a feed lacks with NULL."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True) if by_name else out.union(f)
    return out


def build_fact(feeds: list[DataFrame], statuses: DataFrame, table: str) -> int:
    """Union the staged vendor feeds, attach every matching status row and
    replace the fact table, tagged public. Returns rows written."""
    spark = statuses.sparkSession
    fact = enrich(union_feeds(*feeds, by_name=True), statuses, "id", "dispense_id")
    written = replace_table(fact, table)
    tag_table(spark, table, {CLASSIFICATION: "public"})
    return written


def build_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the sales fact: all feed rows with every status row of their id."""
    table = new_workspace(spark, "build_sales_fact").table("sales_fact")
    build_fact([feed_table(spark, tables_dir)], status_table(spark, tables_dir), table)
    return spark.table(table)


# --------------------------------------------------------------------------- estimates


def approx_distinct_dispenses_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dispense ids per vendor estimated with a HyperLogLog++ sketch
    (relative standard deviation 1%); sketches merge map-side, so copies and
    re-sent rows never raise the estimate."""
    feed = feed_table(spark, tables_dir).where(F.col("id").isNotNull())
    return feed.groupBy(vendor_of("source").alias("vendor")).agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("approx_dispenses"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per vendor from a
    Greenwald-Khanna sketch with rank error at most 1/10000 of the count."""
    feed = feed_table(spark, tables_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return feed.groupBy(vendor_of("source").alias("vendor")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "vendor", "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_stores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest stores of each month by delivered rows.

    Per (month, store) counts come from a partial aggregate, which merges
    map-side into one counter per store and month; the table it yields is
    bounded by stores times months, so the counts are exact (error 0, within
    any stated bound) and every heavy store is found. The top-k window runs
    over that small table."""
    feed = feed_table(spark, tables_dir).where(F.col("store_code").isNotNull())
    counts = feed.groupBy(utc_month("dispensed_at").alias("month"), "store_code").agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows")
    )
    w = Window.partitionBy("month").orderBy(F.col("approx_rows").desc(), F.col("store_code").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
