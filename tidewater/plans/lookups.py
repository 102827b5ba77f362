"""Lookups of the web jobs as their owners deliver them: HTTP statuses as XML, cities as relaxed JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS_SCHEMA = "cd string, category string, description string"
CITY_SCHEMA = "city string, country string"


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``httpstatus`` element, text as written; a damaged file is an error."""
    return spark.read.schema(STATUS_SCHEMA).options(rowTag="httpstatus", mode="FAILFAST", ignoreSurroundingSpaces=False).xml(path)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """One row per line such as ``{city: 'Orka', country: 'Pellor'}``; names and text may also have double quotes.

    A line that isn't a single object is an error.  Spark's reader stops at the end of the first
    object of a line, so what follows it is looked for separately.
    """
    options = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "FAILFAST"}
    text = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
    whole = rf"^\s*\{{(?:{text}|[^'\"{{}}])*+\}}\s*$"
    lines = spark.read.text(path).where(F.trim("value") != "")
    checked = F.when(F.col("value").rlike(whole), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("not a single JSON object: "), "value")))
    return lines.select(F.from_json(checked, CITY_SCHEMA, options).alias("c")).select("c.*")


def web_lookups(statuses: DataFrame, cities: DataFrame) -> DataFrame:
    """Both lookups in one table: code, label and, for statuses, category."""
    status = statuses.select(F.lit("http_status").alias("lookup"), F.col("cd").alias("code"), F.col("description").alias("label"), "category")
    city = cities.select(F.lit("city").alias("lookup"), F.col("city").alias("code"), F.col("country").alias("label"),
                         F.lit(None).cast("string").alias("category"))
    return status.unionByName(city)
