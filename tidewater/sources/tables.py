"""Loading the named input tables of a data folder.

Every job reads its inputs as ``<root>/<name>.parquet``; Spark prunes the
columns and pushes the filters of the job down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, root).truck_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
