"""Intermediate tables and small settings shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the folders that operators make within the block when it ends.

    Results are to be written, not only described, before the end, as they read these
    folders.  Yields the list of folders; the caller may add one of its own.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        context = spark.sparkContext
        for folder in made:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the cluster's shared one, for tables that only one result needs."""
    folder = new_work_dir(spark, purpose)
    made = _made.get()
    if made is not None:
        made.append(folder)
    return folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared folder and read it back.

    Cuts the lineage, so that later steps never repeat the work before them,
    and the files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The number of partitions that the session uses after a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
