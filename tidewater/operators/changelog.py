"""Versioned change logs: a table of writes (row_key, qualifier, version, op, value)
where ``op`` is ``put``, ``delete_row`` or ``delete_column``.

Deletes are reduced to the greatest delete version per row and per cell
before they meet the puts, so the joins carry one small row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.aggregates import newest_with_previous

CELL = ["row_key", "qualifier"]


def surviving_puts(changes: DataFrame, as_of: int | None = None) -> DataFrame:
    """Distinct puts not covered by a delete of their row or cell with a version >= theirs.

    With ``as_of`` only writes with version <= as_of exist, deletes included.
    """
    c = changes if as_of is None else changes.where(F.col("version") <= as_of)
    row_del = c.where(F.col("op") == "delete_row").groupBy("row_key") \
        .agg(F.max("version").alias("_row_del"))
    col_del = c.where(F.col("op") == "delete_column").groupBy(*CELL) \
        .agg(F.max("version").alias("_col_del"))
    puts = c.where(F.col("op") == "put").select(*CELL, "version", "value").distinct()
    j = puts.join(row_del, "row_key", "left").join(col_del, CELL, "left")
    alive = (F.coalesce(F.col("_row_del") < F.col("version"), F.lit(True))
             & F.coalesce(F.col("_col_del") < F.col("version"), F.lit(True)))
    return j.where(alive).select(*CELL, "version", "value")


def snapshot(changes: DataFrame, as_of: int | None = None) -> DataFrame:
    """Current value per cell: the surviving put with the greatest version, then value."""
    p = surviving_puts(changes, as_of)
    best = F.max(F.struct("version", "value")).alias("b")
    return p.groupBy(*CELL).agg(best).select(*CELL, "b.version", "b.value")


def versions(changes: DataFrame, n: int = 3) -> DataFrame:
    """The newest ``n`` surviving versions per cell, each with the value it replaced."""
    p = surviving_puts(changes)
    order = [F.desc("version"), F.desc_nulls_last("value")]
    ranked = newest_with_previous(p, CELL, order, n, "value", "recency", "previous_value")
    return ranked.select(*CELL, "recency", "version", "value", "previous_value")
