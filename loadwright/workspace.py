"""Shared storage for the tables and checkpoints a job writes.

Every job writes its tables into a database of its own, created under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so tables written there survive the loss of any executor and
cut the lineage of the plans that produced them.

When the setting is missing and Spark runs in local mode (tests, a laptop), a
fresh temporary folder is created and registered as the checkpoint folder.
On a cluster a missing setting is an error: a machine-local folder would not be
visible to the executors.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Shuffle files are deleted as soon as the query that wrote them has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering one in local mode."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application sub-folder; its parent is
        # the folder that was asked for.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="loadwright-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def _safe(name: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


@dataclass(frozen=True)
class Workspace:
    """A database created for one job run, with a folder for side files."""

    database: str
    location: str

    def table(self, name: str) -> str:
        """Qualified name of a table in this workspace."""
        return f"`{self.database}`.`{_safe(name)}`"

    def path(self, name: str) -> str:
        """A folder under the workspace for files that are not tables."""
        return f"{self.location}/files/{_safe(name)}"


def new_workspace(spark: SparkSession, purpose: str) -> Workspace:
    """Create a uniquely named database located under the shared folder."""
    base = shared_dir(spark)
    name = f"{_safe(purpose)}_{uuid.uuid4().hex[:10]}"
    location = f"{base}/loadwright/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return Workspace(name, location)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the table read
    back. This cuts the lineage in one pass, small results come back in few
    partitions, and the shuffle files behind them are released."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/loadwright/steps/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
