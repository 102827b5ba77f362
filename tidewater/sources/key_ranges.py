"""Tables kept in key order, so that reading some keys opens only the files that can hold them.

A store has one folder for each load: ``rows`` holds the load's rows in files sorted by key, and
``ranges`` the smallest and largest key of each file.  A read looks the keys up in the ranges
first.  Its cost follows the rows it asks for, and the number of loads, but not the size of the
store.  ``merge_loads`` writes the loads together when there are many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one file; a load of one key only is cut by it, too.
FILE_ROWS = 5_000_000


def add_load(df: DataFrame, key: str, store: str, load: int, files: int | None = None, file_rows: int = FILE_ROWS) -> None:
    """Add the rows of ``df`` to the store as load number ``load``, replacing an earlier attempt at it.

    A key with many rows is spread over several files by the other columns.  Rows without a key
    are kept, in files that no search by key opens unless they hold other keys, too.
    ``files`` is the number of parts; without it Spark chooses by size.
    """
    hashed = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    order = [F.col(key), F.xxhash64(*hashed)]
    parts = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    folder = f"{store}/load={load}"
    # An attempt that ends between the two writes has no ranges, so that none of its rows is read.
    df.sparkSession.createDataFrame([], _RANGES.format(dict(df.dtypes)[key])).write.mode("overwrite").parquet(f"{folder}/ranges")
    parts.sortWithinPartitions(key).write.mode("overwrite").option("maxRecordsPerFile", file_rows).parquet(f"{folder}/rows")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    written.groupBy(F.col("_metadata.file_name").alias("file")) \
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("n_rows")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/ranges")


_RANGES = "file string, first {0}, last {0}, n_rows bigint"


def file_ranges(spark: SparkSession, store: str) -> DataFrame:
    """(load, file, first, last, n_rows) of every file in the store."""
    return spark.read.option("basePath", store).parquet(f"{store}/load=*/ranges")


def _read(spark: SparkSession, store: str, may_hold: Column) -> DataFrame:
    """The files of the store for which ``may_hold`` is true of ``first`` and ``last``."""
    ranges = file_ranges(spark, store)
    found = ranges.where(may_hold).select("load", "file").collect()
    files = [f"{store}/load={r.load}/rows/{r.file}" for r in found]
    if files:
        return spark.read.parquet(*files)
    return spark.read.parquet(f"{store}/load=*/rows").limit(0)


def read_range(spark: SparkSession, store: str, key: str, start=None, stop=None, columns: list[str] | None = None) -> DataFrame:
    """Rows with ``start <= key < stop``; None leaves an end open.  Rows without a key are in no range."""
    may_hold, wanted = F.col("last").isNotNull(), F.col(key).isNotNull()
    if start is not None:
        may_hold, wanted = may_hold & (F.col("last") >= F.lit(start)), wanted & (F.col(key) >= F.lit(start))
    if stop is not None:
        may_hold, wanted = may_hold & (F.col("first") < F.lit(stop)), wanted & (F.col(key) < F.lit(stop))
    return _chosen(_read(spark, store, may_hold).where(wanted), columns)


def read_keys(spark: SparkSession, store: str, key: str, keys: list, columns: list[str] | None = None) -> DataFrame:
    """Rows whose key is one of ``keys``."""
    may_hold = F.exists(F.array(*map(F.lit, keys)), lambda k: k.between(F.col("first"), F.col("last"))) if keys else F.lit(False)
    return _chosen(_read(spark, store, may_hold).where(F.col(key).isin(keys)), columns)


def read_prefix(spark: SparkSession, store: str, key: str, prefix: str, columns: list[str] | None = None) -> DataFrame:
    """Rows whose key, a string, begins with ``prefix``."""
    may_hold = (F.col("last") >= prefix) & (F.left("first", F.lit(len(prefix))) <= prefix)
    return _chosen(_read(spark, store, may_hold).where(F.col(key).startswith(prefix)), columns)


def _chosen(rows: DataFrame, columns: list[str] | None) -> DataFrame:
    return rows.select(*columns) if columns else rows


def merge_loads(spark: SparkSession, store: str, key: str, target: str, files: int | None = None) -> None:
    """Write all loads of ``store`` together as the first load of a new store ``target``."""
    add_load(_read(spark, store, F.lit(True)), key, target, 0, files)
