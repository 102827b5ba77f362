"""Fair driver review: violations beside those expected from the routes and hours driven."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import fleet
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.tables import Tables

CONDITIONS = ["route", "hour", "certified"]


def expected_violations(feed: DataFrame, drivers: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Events, violations and expected violations of each driver.

    A logistic regression gives every event its chance of being a violation from its route,
    its hour of day and the driver's certification (drivers without one or missing from the
    master share a value).  ``penalty`` times the sum of squared weights, intercept left out,
    is added to the mean log loss.  Events without a readable driver or time are left out.

    Events that agree in all three conditions have the same chance, so the regression learns
    from counts: its input has a row or two for each combination, however long the feed.
    """
    spark = feed.sparkSession
    events = fleet.accepted_events(feed, columns=["driver_id", "event_type", "route_name", "event_time"]) \
        .where("driver_id IS NOT NULL AND event_time IS NOT NULL")
    violation = ~F.col("event_type").eqNullSafe(F.lit(fleet.NORMAL_EVENT))
    counts = events.groupBy("driver_id", "route_name", F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(violation).alias("violations"))
    master = fleet.unique_drivers(drivers.select("driver_id", "certified"))
    # the sign in front keeps an empty text apart from a missing one
    known = counts.join(master, "driver_id", "left").select(
        "driver_id", F.concat(F.lit("="), "route_name").alias("route"), F.col("hour").cast("string").alias("hour"),
        F.coalesce(F.concat(F.lit("="), "certified"), F.lit("none")).alias("certified"), "events", "violations")
    path = f"{new_work_dir(spark, 'expected_violations')}/counts"
    known.write.parquet(path)
    counts = spark.read.parquet(path)

    cells = counts.groupBy(*CONDITIONS).agg(F.sum("events").alias("events"), F.sum("violations").alias("violations"))
    if cells.isEmpty():
        return counts.select("driver_id", "events", "violations", F.lit(0.0).alias("expected"))
    chances = _chances(cells, penalty)
    return counts.join(chances, CONDITIONS).groupBy("driver_id").agg(
        F.sum("events").alias("events"), F.sum("violations").alias("violations"),
        F.sum(F.col("events") * F.col("chance")).alias("expected"))


def _chances(cells: DataFrame, penalty: float) -> DataFrame:
    """The chance of a violation for each combination of conditions."""
    numbers, flags = [f"{c}_number" for c in CONDITIONS], [f"{c}_flags" for c in CONDITIONS]
    prepare = Pipeline(stages=[
        StringIndexer(inputCols=CONDITIONS, outputCols=numbers),
        OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features")])
    rows = prepare.fit(cells).transform(cells)
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("violations").cast("double").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("events") - F.col("violations")).cast("double").alias("weight"))))
    learned = rows.select("features", outcomes.alias("o")).select("features", "o.*").where("weight > 0")
    # Spark halves the sum of squares
    regression = LogisticRegression(weightCol="weight", regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000)
    scored = regression.fit(learned).transform(rows)
    return scored.select(*CONDITIONS, vector_to_array("probability")[1].alias("chance"))


def driver_expected_violations_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, root)
    return expected_violations(t.truck_feed, t.truck_drivers)
