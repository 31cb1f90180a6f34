"""Picking one row per key: the latest version, the current status.

``latest_per_key`` is an aggregate, not a window: it takes the maximum of a
struct whose leading fields are the ordering columns. The aggregate is
computed partially before the shuffle, so exact copies and re-sent rows of a
hot key collapse on the map side instead of landing in one task, as a
``row_number`` window would make them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` values.

    ``order`` columns are compared left to right, descending, NULL lowest. The
    remaining columns break full ties, so the choice is deterministic. Columns
    and their order are kept.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in order + rest]).alias("__latest")
    return (
        df.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.max(packed).alias("__latest"))
        .select(*[F.col(f"`{c}`") if c in keys else F.col("__latest")[c].alias(c) for c in df.columns])
    )
