"""Running functions from user-supplied Python code on the executors.

* ``apply_module_function`` ships plain ``.py`` modules (one may import
  another) and applies one of their functions to every value of a column,
  in Arrow batches.
* ``apply_packaged_function`` ships a library packed as an archive (zip or
  tar) and runs one of its batch functions over the rows with
  ``mapInPandas``, so the function sees pandas batches, never the whole table.
* ``apply_to_ordered_groups`` ships modules with a function that reads the rows of a
  group in order and returns rows of its own.

Each file or archive is added to the session once; later calls reuse it.
Workers import through the folder Spark places shipped files in, so the
import works whatever the worker's working directory. Files given at launch
(``spark.submit.pyFiles``, ``--archives``) need no shipping: leave the
``py_files``/``archives`` arguments empty.
"""

from __future__ import annotations

import importlib
import itertools
import operator
import os
import sys
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that a function over groups returns at a time.
RESULTS_AT_A_TIME = 10_000
_SHIPPED: dict[str, set[str]] = {}


def _shipped_for(spark: SparkSession) -> set[str]:
    return _SHIPPED.setdefault(spark.sparkContext.applicationId, set())


def ship_py_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """Add Python files to the session once each."""
    shipped = _shipped_for(spark)
    for path in paths:
        name = os.path.basename(path)
        if name not in shipped:
            spark.sparkContext.addPyFile(path)
            shipped.add(name)


def ship_archives(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Add archives to the session once each; returns their file names (the
    folder each is unpacked into on the workers)."""
    shipped = _shipped_for(spark)
    names = []
    for path in paths:
        name = os.path.basename(path)
        if name not in shipped:
            spark.sparkContext.addArchive(path)
            shipped.add(name)
        names.append(name)
    return names


def _resolve(ref: str):
    module, _, function = ref.partition(":")
    if not function:
        raise ValueError(f"expected 'module:function', got {ref!r}")
    return getattr(importlib.import_module(module), function)


def apply_module_function(
    df: DataFrame,
    column: str,
    ref: str,
    output: str = "transformed",
    return_type: T.DataType | str = "string",
    py_files: Iterable[str] = (),
) -> DataFrame:
    """Add ``output`` = ``module.function(value)`` for every value of
    ``column``, NULLs included (the function decides what NULL gives)."""
    ship_py_files(df.sparkSession, py_files)

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        fn = _resolve(ref)
        return pd.Series([fn(v) for v in values.tolist()], dtype=object)

    return df.withColumn(output, apply(F.col(column)))


def apply_packaged_function(
    df: DataFrame,
    ref: str,
    schema: T.StructType | str,
    archives: Iterable[str] = (),
) -> DataFrame:
    """Run ``module.function(batch)`` from a shipped archive over the rows in
    pandas batches. The function takes a pandas DataFrame and returns one
    shaped as ``schema``; its result must not depend on how rows are split."""
    folders = ship_archives(df.sparkSession, archives)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for folder in folders:
            path = SparkFiles.get(folder)
            if path not in sys.path:
                sys.path.insert(0, path)
        fn = _resolve(ref)
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def apply_to_ordered_groups(
    df: DataFrame, group: str, order: Sequence[Column | str], ref: str, schema: T.StructType | str, py_files: Iterable[str] = ()
) -> DataFrame:
    """Run ``module.function(key, rows)`` for every value of ``group``, NULL included.

    ``rows`` gives the group's rows one after the other, as dicts in the given order, and the
    function yields rows of its own, as dicts shaped as ``schema``. A group passes through one
    task in a single pass but is never held in memory. Rows that the function leaves unread
    are skipped.
    """
    ship_py_files(df.sparkSession, py_files)
    out = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = _resolve(ref)
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for key, mine in itertools.groupby(rows, operator.itemgetter(group)) for result in fn(key, mine))
        while part := list(itertools.islice(results, RESULTS_AT_A_TIME)):
            yield pa.RecordBatch.from_pylist(part, arrow)

    return df.repartition(F.col(group)).sortWithinPartitions(F.col(group), *order).mapInArrow(run, out)
