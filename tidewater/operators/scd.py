"""Slowly changing dimensions (type 1 and type 2) and their load-by-load replay.

Plain Parquet has no MERGE, so a new state is written to a fresh folder and
then becomes current; the input is never overwritten while it is read.
Replays keep the state as one folder per load that holds only what the load
added, so a load costs what it brings, and a stopped run resumes at the next one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import number_rows
from tidewater.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


# --------------------------------------------------------------------------
# Type 1
# --------------------------------------------------------------------------

def scd1_merge(history: DataFrame, increment: DataFrame, key: str,
               increment_rows: int | None = None) -> DataFrame:
    """History rows whose key is not in the increment, plus every increment row.

    Null keys never match, so null-key history rows stay.  Only the
    increment's keys are shuffled or broadcast; see ``_increment_keys``.  Repeated keys and
    rows of the increment are all kept; nothing but the key is compared.
    Empty inputs need no special case: an empty increment leaves the history,
    an empty history gives the increment.  Applying an increment twice gives
    the same result.
    """
    kept = history.join(_increment_keys(increment, key, increment_rows), key, "left_anti")
    return kept.unionByName(increment)


def _increment_keys(increment: DataFrame, key: str, increment_rows: int | None = None) -> DataFrame:
    """The increment's distinct non-null keys, broadcast when they are few, so
    the (much larger) history is streamed past them instead of being shuffled
    on the key at every load.

    The keys are at most the increment's rows: a caller that already knows
    that count (``increment_rows``) spares the capped count that otherwise
    checks the bound.
    """
    keys = increment.select(key).where(F.col(key).isNotNull()).distinct()
    if increment_rows is None:
        return bounded_broadcast(keys)
    return F.broadcast(keys) if increment_rows <= DEFAULT_BROADCAST_ROWS else keys


def scd1_latest_load(loads: DataFrame, key: str, load_col: str) -> DataFrame:
    """The result of applying every load in order by the type 1 rule, in one pass.

    For a non-null key it is all rows of the highest load containing that
    key; null-key rows of every load are kept.  ``max_by`` per key is a
    partial aggregation, so hot keys are combined map-side.
    """
    latest = loads.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(load_col).alias("_last"))
    nonnull = loads.join(latest, key, "inner").where(F.col(load_col) == F.col("_last")).drop("_last")
    return nonnull.unionByName(loads.where(F.col(key).isNull()))


# --------------------------------------------------------------------------
# Type 2
# --------------------------------------------------------------------------

def version_rows(df: DataFrame, key: str, order: list[Column], ver: str = "ver",
                 offset: DataFrame | None = None, skew: str = "auto") -> DataFrame:
    """Number each key's rows from 1 in ``order`` (plus the key's ``offset`` when given).

    ``offset`` holds (key, _base); keys without a row start at 1.  Null keys
    form one group that never takes an offset.  ``skew`` chooses how keys
    are numbered (see ``number_rows``): by default a key holding more than
    a task's share of the rows is spread over several tasks, otherwise a
    plain window numbers each key in one task.
    """
    numbered = number_rows(df, [key], order, "_rn", skew)
    if offset is None:
        return numbered.withColumn(ver, F.col("_rn").cast("int")).drop("_rn")
    joined = numbered.join(offset, key, "left")
    return joined.withColumn(
        ver, (F.col("_rn") + F.coalesce(F.col("_base"), F.lit(0))).cast("int")
    ).drop("_rn", "_base")


def scd2_merge(history: DataFrame, increment: DataFrame, key: str, order: list[Column],
               ver: str = "ver", skew: str = "auto", history_is_set: bool = False,
               increment_rows: int | None = None) -> DataFrame:
    """Append every incoming row as its key's next version; keep all history.

    ``history`` already carries ``ver``.  There is no change detection: an
    unchanged row still gets a new version.  The result is the set union.

    A non-null key's new rows take versions above the key's highest one, so
    they can never equal a history row; only null-key rows (numbered from 1
    in every increment) can.  With ``history_is_set`` (true of any state this
    module wrote) the history is therefore kept as it is and only the new
    null-key rows are checked against the history's null-key rows, so a
    merge never shuffles the whole history.  Otherwise the union is made
    distinct as a whole.
    """
    if not history_is_set:
        return history.unionByName(_next_versions(history, increment, key, order, ver, skew, increment_rows)).distinct()
    return history.unionByName(scd2_new_rows(history, increment, key, order, ver, skew, increment_rows))


def _next_versions(history: DataFrame, increment: DataFrame, key: str, order: list[Column],
                   ver: str, skew: str, increment_rows: int | None) -> DataFrame:
    touched = history.join(_increment_keys(increment, key, increment_rows), key, "left_semi")
    base = touched.groupBy(key).agg(F.max(ver).alias("_base"))
    return version_rows(increment, key, order, ver, base, skew).select(*history.columns)


def scd2_new_rows(history: DataFrame, increment: DataFrame, key: str, order: list[Column],
                  ver: str = "ver", skew: str = "auto", increment_rows: int | None = None) -> DataFrame:
    """What a type 2 merge adds to a history that holds no row twice."""
    new = _next_versions(history, increment, key, order, ver, skew, increment_rows)
    unseen_null = new.where(F.col(key).isNull()).subtract(history.where(F.col(key).isNull()))
    return new.where(F.col(key).isNotNull()).unionByName(unseen_null)


def scd2_first_load(rows: DataFrame, key: str, order: list[Column], ver: str = "ver",
                    skew: str = "auto") -> DataFrame:
    """Version the first load: each key's rows numbered from 1 in ``order``.

    Every row gets a (key, version) pair of its own (null keys form one
    group), so the result is already a set.
    """
    return version_rows(rows, key, order, ver, skew=skew)


# --------------------------------------------------------------------------
# Load-by-load replay with persisted state
# --------------------------------------------------------------------------

def _load_sizes(loads: DataFrame, load_col: str) -> list[tuple[int, int]]:
    # Only (load number, rows) per load reaches the driver, to drive the loop.
    per_load = loads.where(F.col(load_col).isNotNull()).groupBy(load_col).agg(F.count(F.lit(1)).alias("_n")).orderBy(load_col)
    return [(r[0], r[1]) for r in per_load.collect()]


def _completed_loads(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """By load number the folder that the load was committed to (it has a _SUCCESS file)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done: dict[int, str] = {}
    if fs.exists(path):
        for name in sorted(status.getPath().getName() for status in fs.listStatus(path)):
            number = re.fullmatch(r"load_(-?\d+)_\w+", name)
            if number and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{state_dir}/{name}", "_SUCCESS")):
                done.setdefault(int(number[1]), f"{state_dir}/{name}")
    return done


def replay_loads(spark: SparkSession, loads: DataFrame, load_col: str, state_dir: str, added) -> DataFrame:
    """Apply loads in ascending order and return the state: all rows that they added.

    ``added(state, rows, n_rows)`` gives what a load of ``n_rows`` rows adds to the
    state so far (None before the first load).  Only that is written, to a new
    folder below ``state_dir`` whose ``_SUCCESS`` marker records progress; a rerun
    with the same ``state_dir`` continues after the last load written, and what a
    stopped run left unfinished is passed over.  Reading the state from its
    folders keeps the plan small however many loads there are.
    """
    done = _completed_loads(spark, state_dir)
    last = max(done, default=None)
    schema = spark.read.parquet(done[last]).schema if done else None  # read once, not from all folders at each load
    for n, n_rows in _load_sizes(loads, load_col):
        if last is not None and n <= last:
            continue
        state = spark.read.schema(schema).parquet(*done.values()) if done else None
        path = f"{state_dir}/load_{n}_{uuid.uuid4().hex}"
        new = added(state, loads.where(F.col(load_col) == n), n_rows)
        new.write.parquet(path)
        done[n], schema = path, new.schema
    return spark.read.schema(schema).parquet(*done.values()) if done else added(None, loads, 0)
