"""JDBC sources: copy a remote table or run a query inside the remote database.

Connection settings (URL, user, password, driver class) are passed in as a
mapping read from run-time configuration, never written in code. A whole-table
copy can be split into parallel range reads on a numeric column; filters and
column choices of the caller are pushed to the remote database by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CONNECTION_KEYS = ("url", "user", "password", "driver")


def connection_from_conf(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Read ``<prefix>.url``, ``.user``, ``.password`` and ``.driver`` from the
    session configuration (set with ``--conf`` at launch)."""
    conn = {}
    for key in CONNECTION_KEYS:
        value = spark.conf.get(f"{prefix}.{key}", None)
        if value is not None:
            conn[key] = value
    if "url" not in conn:
        raise ValueError(f"no JDBC url configured under {prefix}.url")
    return conn


def _reader(spark: SparkSession, conn: Mapping[str, str], fetch_size: int):
    reader = spark.read.format("jdbc").option("fetchsize", str(fetch_size))
    for key, value in conn.items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(
    spark: SparkSession,
    conn: Mapping[str, str],
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    column_types: str | None = None,
) -> DataFrame:
    """Copy a whole remote table or catalog view.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    ``column_types`` overrides the Spark types of chosen columns (for
    example ``"netwr DECIMAL(15,2)"``) so decimals keep precision and scale.
    """
    reader = _reader(spark, conn, fetch_size).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    if column_types:
        reader = reader.option("customSchema", column_types)
    return reader.load()


def read_jdbc_query(
    spark: SparkSession,
    conn: Mapping[str, str],
    sql: str,
    fetch_size: int = 10_000,
    column_types: str | None = None,
) -> DataFrame:
    """Run ``sql`` inside the remote database and scan its result.

    A limit written in ``sql`` is applied by the remote database, so only the
    limited rows cross the connection.
    """
    reader = _reader(spark, conn, fetch_size).option("query", sql)
    if column_types:
        reader = reader.option("customSchema", column_types)
    return reader.load()


def limited_query(table: str, n: int, dialect: str = "ansi") -> str:
    """A query returning at most ``n`` rows of ``table``, limited remotely."""
    if dialect in ("ansi", "derby", "db2", "oracle"):
        return f"SELECT * FROM {table} FETCH FIRST {int(n)} ROWS ONLY"
    return f"SELECT * FROM {table} LIMIT {int(n)}"
