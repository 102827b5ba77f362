"""Jobs on the event table read as other kinds of data: a versioned change log,
a follower graph with posts, and a tweet feed.

``events`` (event_id, ts, user_id, event_type, value, props) is derived with
Spark into each shape by a fixed rule, so the work grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators import changelog
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.tables import Tables


# --------------------------------------------------------------------------
# Change log
# --------------------------------------------------------------------------

def change_log_from_events(events: DataFrame) -> DataFrame:
    """One write per distinct event with user, type and id.

    row_key is the user id as text, qualifier the event type, version the
    event id, value the props text; the op is delete_row when the id is a
    multiple of 97, else delete_column for multiples of 50, else put.
    """
    e = events.distinct().where(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_id").isNotNull()
    )
    op = (F.when(F.pmod("event_id", F.lit(97)) == 0, F.lit("delete_row"))
          .when(F.pmod("event_id", F.lit(50)) == 0, F.lit("delete_column"))
          .otherwise(F.lit("put")))
    return e.select(
        F.col("user_id").cast("string").alias("row_key"), F.col("event_type").alias("qualifier"),
        F.col("event_id").alias("version"), op.alias("op"), F.col("props").alias("value"),
    )


# --------------------------------------------------------------------------
# Follower graph and timelines
# --------------------------------------------------------------------------

def follow_rows(events: DataFrame) -> DataFrame:
    """(follower, followee) for every event: user id to the integer field k of props;
    rows with a null side or a self-follow are skipped; repeats are kept."""
    k = C.parse_int(F.get_json_object("props", "$.k"), "bigint")
    e = events.select(F.col("user_id").alias("follower"), k.alias("followee"))
    return e.where(
        F.col("follower").isNotNull() & F.col("followee").isNotNull()
        & (F.col("follower") != F.col("followee"))
    )


def follow_edges(events: DataFrame) -> DataFrame:
    """Distinct (follower, followee) edges."""
    return follow_rows(events).distinct()


def follow_relations(edges: DataFrame) -> DataFrame:
    """Per user: following, followers and mutual follows.

    Each edge is keyed by its unordered pair {a, b} (a < b) and one
    aggregation records whether a→b and b→a exist; that also removes repeated
    edges.  Each pair then contributes to both of its users, and a second
    aggregation sums per user.  One scan, two shuffles with map-side
    combining, and no self-join, so a user with very many follows is summed
    in partial aggregates rather than joined.
    """
    a = F.least("follower", "followee")
    b = F.greatest("follower", "followee")
    forward = (F.col("follower") < F.col("followee")).cast("int")
    pairs = edges.select(a.alias("a"), b.alias("b"), forward.alias("fwd")).groupBy("a", "b").agg(
        F.max("fwd").alias("ab"), F.max(1 - F.col("fwd")).alias("ba"))
    both = F.col("ab") * F.col("ba")
    per_user = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("user_id"), F.col("ab").alias("o"), F.col("ba").alias("i"), both.alias("m")),
        F.struct(F.col("b").alias("user_id"), F.col("ba").alias("o"), F.col("ab").alias("i"), both.alias("m")),
    )).alias("u")).select("u.*")
    out = per_user.groupBy("user_id").agg(
        F.sum("o").cast("bigint").alias("following"),
        F.sum("i").cast("bigint").alias("followers"),
        F.sum("m").cast("bigint").alias("mutual"),
    )
    return out


def posts_from_events(events: DataFrame) -> DataFrame:
    """One post per distinct event with a user and a time."""
    e = events.distinct().where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return e.select(
        F.col("event_id").alias("post_id"), F.col("user_id").alias("author"),
        F.col("ts").cast("timestamp").alias("ts"), F.col("event_type").alias("text"),
    )


def build_timelines(edges: DataFrame, posts: DataFrame, n: int = 5) -> DataFrame:
    """Each follower's ``n`` newest posts of the authors they follow.

    A follower's top n is always among the top n of each author followed, so
    authors are cut to their own top n first (a per-author top-n the
    optimizer pushes below the shuffle).  The fan-out join then carries at
    most n posts per followed author, never all pairs.
    """
    order = [F.desc("ts"), F.desc("post_id"), F.desc_nulls_last("text")]
    per_author = posts.withColumn(
        "_r", F.row_number().over(Window.partitionBy("author").orderBy(*order))
    ).where(F.col("_r") <= n).drop("_r")
    cand = edges.join(per_author, edges["followee"] == per_author["author"], "inner") \
        .select(F.col("follower").alias("user_id"), "post_id", "author", "ts", "text")
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "post_id", "author", "ts", "text"
    )


# --------------------------------------------------------------------------
# Tweets
# --------------------------------------------------------------------------

def tweets_from_events(events: DataFrame) -> DataFrame:
    """One tweet per event: id, place, favourite count, text, followers and no links."""
    return events.select(
        F.col("event_id").alias("id"), F.col("event_type").alias("place"),
        F.col("value").try_cast("bigint").alias("favorite_count"), F.col("props").alias("text"),
        F.col("user_id").alias("followers_count"), F.array().cast("array<string>").alias("urls"),
    )


def max_favourites_per_place(tweets: DataFrame) -> DataFrame:
    """Highest favourite count per place (the column keeps its historical name, retweets)."""
    return tweets.groupBy("place").agg(F.max("favorite_count").cast("bigint").alias("retweets"))


def tweet_documents(tweets: DataFrame) -> DataFrame:
    """Search documents of id, text, follower count and links, keyed by tweet id."""
    return tweets.select("id", "text", "followers_count", "urls")


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def _events(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, root).events


def changelog_apply_deletes_job(spark: SparkSession, root: str) -> DataFrame:
    return changelog.surviving_puts(change_log_from_events(_events(spark, root)))


def changelog_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return changelog.snapshot(change_log_from_events(_events(spark, root)))


def changelog_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return changelog.versions(change_log_from_events(_events(spark, root)))


def follow_relations_job(spark: SparkSession, root: str) -> DataFrame:
    return follow_relations(follow_rows(_events(spark, root)))


def build_timelines_job(spark: SparkSession, root: str) -> DataFrame:
    e = _events(spark, root)
    return build_timelines(follow_edges(e), posts_from_events(e))


def tweet_digest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The digest; the tweets' search documents are brought up to date below ``out``."""
    tweets = tweets_from_events(_events(spark, root))
    upsert_tweet_documents(spark, tweets, out or new_work_dir(spark, "tweet_documents"))
    return max_favourites_per_place(tweets)


def tweet_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return tweet_documents(tweets_from_events(_events(spark, root)))


def upsert_tweet_documents(spark: SparkSession, tweets: DataFrame, base: str) -> str:
    """Upsert tweet documents by id into the newest snapshot below ``base`` (a
    later document replaces an earlier one of the same id); returns the new snapshot."""
    from tidewater.sources.io import current_snapshot, upsert_documents, write_new_snapshot
    cur = current_snapshot(spark, base)
    docs = tweet_documents(tweets).withColumn("_seq", F.lit(0).cast("long"))
    current = spark.read.parquet(cur).withColumn("_seq", F.lit(-1).cast("long")) if cur else None
    merged = upsert_documents(current, docs, "id", ["_seq"]).drop("_seq")
    return write_new_snapshot(merged, base)

# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, for checking
# --------------------------------------------------------------------------

CHANGE_LOG_SQL = """
WITH w AS (SELECT CAST(user_id AS VARCHAR) AS row_key, event_type AS qualifier, event_id AS version,
                  CASE WHEN event_id % 97 = 0 THEN 'delete_row' WHEN event_id % 50 = 0 THEN 'delete_column'
                       ELSE 'put' END AS op, props AS value
           FROM (SELECT DISTINCT * FROM events)
           WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_id IS NOT NULL),
alive AS (SELECT DISTINCT row_key, qualifier, version, value FROM w p WHERE op = 'put'
  AND NOT EXISTS (SELECT 1 FROM w d WHERE d.op = 'delete_row' AND d.row_key = p.row_key
                  AND d.version >= p.version)
  AND NOT EXISTS (SELECT 1 FROM w d WHERE d.op = 'delete_column' AND d.row_key = p.row_key
                  AND d.qualifier = p.qualifier AND d.version >= p.version))
"""

CHANGELOG_APPLY_DELETES_SQL = CHANGE_LOG_SQL + "SELECT * FROM alive"

CHANGELOG_SNAPSHOT_SQL = CHANGE_LOG_SQL + """
SELECT row_key, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, qualifier
                               ORDER BY version DESC, value DESC NULLS LAST) AS r FROM alive)
WHERE r = 1
"""

FOLLOW_RELATIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS follower,
                  TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS followee FROM events),
edges AS (SELECT * FROM e WHERE follower IS NOT NULL AND followee IS NOT NULL AND follower <> followee),
users AS (SELECT follower AS user_id FROM edges UNION SELECT followee FROM edges)
SELECT u.user_id,
       (SELECT count(*) FROM edges WHERE follower = u.user_id) AS following,
       (SELECT count(*) FROM edges WHERE followee = u.user_id) AS followers,
       (SELECT count(*) FROM edges a JOIN edges b ON a.followee = b.follower AND b.followee = a.follower
        WHERE a.follower = u.user_id) AS mutual
FROM users u
"""

TWEET_DIGEST_SQL = """
SELECT event_type AS place, CAST(max(CAST(trunc(value) AS INTEGER)) AS BIGINT) AS retweets
FROM events GROUP BY event_type
"""

CHANGELOG_VERSIONS_SQL = CHANGE_LOG_SQL + """
SELECT row_key, qualifier, CAST(recency AS INTEGER) AS recency, version, value, previous_value FROM (
  SELECT *, row_number() OVER w AS recency, lead(value) OVER w AS previous_value FROM alive
  WINDOW w AS (PARTITION BY row_key, qualifier ORDER BY version DESC, value DESC NULLS LAST))
WHERE recency <= 3
"""

BUILD_TIMELINES_SQL = """
WITH e AS (SELECT DISTINCT user_id AS follower,
                  TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS followee FROM events),
edges AS (SELECT * FROM e WHERE follower IS NOT NULL AND followee IS NOT NULL AND follower <> followee),
posts AS (SELECT event_id AS post_id, user_id AS author, CAST(ts AS TIMESTAMP) AS ts, event_type AS text
          FROM (SELECT DISTINCT * FROM events) WHERE user_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT e.follower AS user_id, p.*, row_number() OVER (PARTITION BY e.follower
          ORDER BY p.ts DESC, p.post_id DESC, p.text DESC NULLS LAST) AS rank
      FROM edges e JOIN posts p ON e.followee = p.author)
SELECT user_id, CAST(rank AS INTEGER) AS rank, post_id, author, ts, text FROM r WHERE rank <= 5
"""

TWEET_DOCUMENTS_SQL = """
SELECT event_id AS id, props AS text, user_id AS followers_count, []::VARCHAR[] AS urls FROM events
"""
