"""Join helpers.

Broadcasting is only safe for a side whose size is bounded.  ``bounded_broadcast``
checks the bound with a cheap capped count before it hints a broadcast, and
otherwise leaves the side alone so Spark plans a shuffle join (which adaptive
execution may still turn into a broadcast join at run time, from measured sizes,
and splits skewed partitions of).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a lookup may hold and still be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows of an already small lookup,
    so it stays cheap even when the lookup is unexpectedly large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a small lookup table to ``df``, broadcast when its size allows."""
    return df.join(bounded_broadcast(lookup, max_rows), on, how)


def split_by_keys(df: DataFrame, keys: DataFrame, on: str, most_bits: int = 1 << 27) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``on`` may be among ``keys``, and those whose ``on`` is not.

    No row of the first part is missed; a few others are in it, so an exact join
    follows, which then shuffles those rows only.  Every task gets a bitmap of
    hashed keys, of ``most_bits`` at most: with more keys the first part has more
    rows than needed.  ``keys`` is read twice or more and has one column, ``on``,
    of the same type as in ``df``.
    """
    bits = min(max(32 * keys.count(), 1 << 15), most_bits)
    place = F.pmod(F.xxhash64(on), F.lit(bits)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias("marks_bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    place = F.pmod(F.xxhash64(df[on]), F.lit(bits)) + 1
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("marks"), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(place) == F.col("marks_bucket")) & (F.getbit(byte, bit % 8) == 1)
    marks = F.broadcast(marks)
    return df.join(marks, marked, "left_semi"), df.join(marks, marked, "left_anti")


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose whole tuple does not occur in ``b``, nulls equal, repeats kept.

    Unlike ``exceptAll`` (which cancels repeats one by one) and ``subtract``
    (which removes repeats), every copy of a surviving row is kept.
    """
    cols = a.columns
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return a.join(b.select(*cols).distinct(), cond, "left_anti")


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (nulls compare equal)."""
    return a.intersect(b.select(*a.columns))


def cogroup_by_key(a: DataFrame, b: DataFrame, key: str, a_col: str, b_col: str) -> DataFrame:
    """Per key, the sorted distinct values of each side; a missing side gives an empty array.

    Both sides go through one shuffle: the rows are tagged by side, unioned and
    grouped once.  ``collect_set`` combines map-side, so a hot key only ships
    its distinct values.
    """
    a_type = a.schema[a_col].dataType
    b_type = b.schema[b_col].dataType
    tagged = a.select(
        key, F.col(a_col).alias("_a"), F.lit(None).cast(b_type).alias("_b")
    ).unionByName(
        b.select(key, F.lit(None).cast(a_type).alias("_a"), F.col(b_col).alias("_b"))
    )
    return tagged.groupBy(key).agg(
        F.array_sort(F.collect_set("_a")).alias(a_col),
        F.array_sort(F.collect_set("_b")).alias(b_col),
    )


def valid_spans(master: DataFrame, changes: DataFrame, key: str, at: str, order: str, values: list[str]) -> DataFrame:
    """A lookup with the times from which and until which each row holds: ``valid_from``, ``valid_to``.

    ``master`` holds before the first change of a key.  A change sets all ``values`` of its
    key from ``at`` on; of changes at the same time the one with the greatest ``order``
    counts.  Copies of a row count once, and keys may be missing from ``master``.
    """
    latest = F.max_by(F.struct(*values), F.struct(order)).alias("v")
    steps = changes.groupBy(key, F.col(at).alias("valid_from")).agg(latest)
    first, last = (F.lit(t).cast("timestamp") for t in ("0001-01-01 00:00:00", "9999-12-31 00:00:00"))
    steps = steps.select(key, "valid_from", "v").unionByName(
        master.dropDuplicates([key]).select(key, first.alias("valid_from"), F.struct(*values).alias("v")))
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return steps.withColumn("valid_to", F.coalesce(until, last)).select(key, "valid_from", "valid_to", "v.*")


def join_as_of(rows: DataFrame, spans: DataFrame, key: str, time: str) -> DataFrame:
    """Adds to each row the values of its key in force at its ``time``; null where there are none."""
    s = spans.withColumnRenamed(key, "_key")
    held = (F.col(key) == F.col("_key")) & (F.col("valid_from") <= F.col(time)) & (F.col(time) < F.col("valid_to"))
    return rows.join(s, held, "left").drop("_key", "valid_from", "valid_to")
