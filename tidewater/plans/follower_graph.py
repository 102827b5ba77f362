"""Influence and suggestions in a follower graph of distinct (follower, followee) edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.social import follow_edges
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.io import stored
from tidewater.sources.tables import Tables

#: Paths of two follows that one task counts, about.
PATHS = 1_000_000


def follow_influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Score of every user in the graph: a follow passes on ``damping`` of the follower's score,
    shared among all whom they follow.

    Scores are positive, add up to 1 and differ from the exact solution by about ``tolerance``
    of themselves at most.  Users who follow nobody give their share to all users alike; as that
    adds the same to everyone, it is left to the final scaling.

    Each step passes on what users gained in the step before, starting with 1 for everyone.
    Passing on keeps an order between gains: if all of them are now between ``low`` and ``high``
    times those of two steps ago, all later ones will be, too.  That bounds what is still to
    come, and the steps end once the bounds are close.  Each step is stored, so a lost
    executor repeats one step at most and plans stay short.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "follow_influence")
    following = edges.groupBy("follower").agg(F.count(F.lit(1)).alias("following"))
    edges.join(following, "follower").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    users = links.select(F.explode(F.array("follower", "followee")).alias("user_id")).distinct()
    zero = F.lit(0.0)
    state = users.select("user_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("gain"), zero.alias("last"), zero.alias("before"))

    step, rest = 0, None
    while rest is None:
        step += 1
        _passed_on(state, links, damping).write.parquet(f"{work}/step={step}")
        state = spark.read.parquet(f"{work}/step={step}")
        rest = _still_to_come(state, damping, tolerance) if step > 1 else None
    final = state.select("user_id", (F.col("total") + rest * (F.col("gain") + F.col("last"))).alias("score"))
    scale = final.agg(F.sum("score")).first()[0] or 1.0
    return final.select("user_id", (F.col("score") / scale).alias("score"))


def _passed_on(state: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """The state one step later: per user the total, the new gain and the two gains before it."""
    zero = F.lit(0.0)
    sent = links.join(state.where("gain > 0"), links["follower"] == state["user_id"]).select(
        F.col("followee").alias("user_id"), zero.alias("total"), (damping * F.col("gain") / F.col("following")).alias("gain"),
        zero.alias("last"), zero.alias("before"))
    kept = state.select("user_id", "total", zero.alias("gain"), F.col("gain").alias("last"), F.col("last").alias("before"))
    return sent.unionByName(kept).groupBy("user_id").agg(
        (F.sum("total") + F.sum("gain")).alias("total"), *[F.sum(c).alias(c) for c in ("gain", "last", "before")])


def _still_to_come(state: DataFrame, damping: float, tolerance: float) -> float | None:
    """All later gains as a multiple of the last two, or None while that is too uncertain."""
    ratio = F.when(F.col("before") > 0, F.col("gain") / F.col("before"))
    low, high, weight, gain = state.agg(
        F.min(ratio), F.max(ratio), F.max((F.col("gain") + F.col("last")) / F.col("total")), F.sum("gain")).first()
    if not gain or gain * damping / (1 - damping) <= tolerance:
        return 0.0
    if high < 1:
        low, high = low / (1 - low), high / (1 - high)
        if weight * (high - low) / 2 <= tolerance:
            return (low + high) / 2
    return None


def follow_suggestions(edges: DataFrame, n: int = 5) -> DataFrame:
    """For every user the ``n`` users most followed by those they follow and not yet followed themselves.

    Ties go to the smaller id.  Users are dealt into buckets, as many as the number of paths
    of two follows asks for, and each bucket gets the follows of those whom its users follow.
    So all counts of a user are made in one task, and tasks don't grow with the graph.  Every
    user is also taken to follow themselves: what is found that way is followed already.
    """
    spark = edges.sparkSession
    edges = stored(edges, new_work_dir(spark, "follow_suggestions"))
    follows = edges.groupBy(F.col("follower").alias("user_id")).agg(F.count(F.lit(1)).alias("out"))
    followed = edges.groupBy(F.col("followee").alias("user_id")).agg(F.count(F.lit(1)).alias("in"))
    paths = follows.join(followed, "user_id").agg(F.sum(F.col("in") * F.col("out"))).first()[0] or 0
    buckets = 1 + paths // PATHS
    mine = edges.select(F.col("follower").alias("user_id"), F.col("followee").alias("via")) \
        .unionByName(follows.select("user_id", F.col("user_id").alias("via"))) \
        .withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(buckets)))
    theirs = edges.select(F.col("follower").alias("via"), F.col("followee").alias("suggested")) \
        .join(mine.select("bucket", "via").distinct(), "via")
    counted = mine.repartition(buckets, "bucket").join(theirs.repartition(buckets, "bucket"), ["bucket", "via"]) \
        .where("user_id <> suggested").groupBy("bucket", "user_id", "suggested").agg(
            F.count(F.when(F.col("via") != F.col("user_id"), 1)).alias("common"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("bucket", "user_id").orderBy(F.desc("common"), "suggested")
    return counted.where("common = rows").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n) \
        .select("user_id", "rank", "suggested", "common")


def follow_influence_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return follow_influence(follow_edges(Tables(spark, root).events))


def follow_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return follow_suggestions(follow_edges(Tables(spark, root).events))


# What follow_suggestions_job returns, in DuckDB SQL, for checking.
FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS follower, TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS followee FROM events),
edges AS (SELECT * FROM e WHERE follower IS NOT NULL AND followee IS NOT NULL AND follower <> followee),
c AS (SELECT a.follower AS user_id, b.followee AS suggested, count(*) AS common
      FROM edges a JOIN edges b ON a.followee = b.follower AND b.followee <> a.follower
      WHERE (a.follower, b.followee) NOT IN (SELECT (follower, followee) FROM edges) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested) AS INTEGER) AS rank, suggested, common
FROM c QUALIFY rank <= 5
"""
