"""Structured Streaming jobs.

Each job takes a streaming DataFrame (a topic or a file stream), a work
folder for its outputs and a checkpoint folder, runs until the available
input is processed (or keeps running with another trigger), and returns the
job's result read back from its sink.  Per-batch logic reuses the batch
functions of ``tidewater.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions import columns as C
from tidewater.operators.joins import join_as_of, valid_spans
from tidewater.plans import documents, fleet, weblog, webusers
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.growing_files import growing_lines
from tidewater.sources.tables import Tables
from tidewater.streaming.core import (add_by_day, arrivals, current_rows, first_deliveries, for_each_batch, get_days, keep_lookup,
                                      note, put_by_day, read_batches, stored_days, table_stream, upsert, write_batch)

# --------------------------------------------------------------------------
# Fleet
# --------------------------------------------------------------------------

DETAIL_COLUMNS = ["driver_id", "truck_id", "event_type", "name", "location", "certified",
                  "number_of_events", "event_miles"]


def new_records(batch: DataFrame, work_dir: str, batch_id: int) -> DataFrame:
    """The topic records of a batch without redelivered copies, of this batch or earlier ones."""
    return first_deliveries(batch, fleet.RECORD_KEY, "kafka_ts", f"{work_dir}/seen", batch_id)


def fleet_event_stream(spark: SparkSession, feed: DataFrame, weeks: DataFrame, drivers: DataFrame,
                       work_dir: str, trigger: dict | None = None, refresh_drivers=None) -> DataFrame:
    """The fleet streaming job.

    Per micro-batch: parse and type the messages, quarantine those without
    eight fields, take the violations, and publish three outputs keyed by
    batch id (counts with driver details, distinct violations, geo events).
    Driver attributes and timesheet totals are lookups loaded once and
    kept for the life of the query; with ``refresh_drivers`` (a function
    returning the driver table) the drivers are reloaded for every batch.
    Returns the per-(driver, truck, type) totals summed over all batches.
    """
    totals = keep_lookup(weeks.select("driver_id").distinct(), f"{work_dir}/lookups/totals")
    static_drivers = keep_lookup(fleet.unique_drivers(drivers).select("driver_id", "name", "location", "certified"),
                                 f"{work_dir}/lookups/drivers")
    out = {k: f"{work_dir}/{k}" for k in ("details", "violations", "geo", "rejects")}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = fleet.parse_events(new_records(batch, work_dir, batch_id)).persist()
        drv = static_drivers
        if refresh_drivers is not None:
            drv = fleet.unique_drivers(refresh_drivers()).select(
                "driver_id", "name", "location", "certified")
        accepted = parsed.where(F.col("field_count") == fleet.EVENT_FIELDS)
        rejects = parsed.where(F.col("value").isNull() | (F.col("field_count") != fleet.EVENT_FIELDS))
        write_batch(rejects.select(*fleet.RECORD_KEY, "value", "field_count"), out["rejects"], batch_id)
        groups = fleet.violations(accepted).where(F.col("driver_id").isNotNull()) \
            .groupBy("driver_id", "truck_id", "event_type").agg(
                F.count(F.lit(1)).alias("number_of_events"), F.sum("miles").alias("event_miles"))
        details = groups.join(totals, "driver_id", "left_semi").join(drv, "driver_id", "left")
        write_batch(details.select(*DETAIL_COLUMNS), out["details"], batch_id)
        write_batch(fleet.fleet_violations(accepted), out["violations"], batch_id)
        write_batch(fleet.located_violations(accepted, drv.select("driver_id", "name")), out["geo"], batch_id)
        parsed.unpersist()

    query = for_each_batch(feed, per_batch, f"{work_dir}/_checkpoint", trigger)
    if query.isActive:
        return query
    d = read_batches(spark, out["details"])
    return d.groupBy("driver_id", "truck_id", "event_type").agg(
        F.max("name").alias("name"), F.max("location").alias("location"),
        F.max("certified").alias("certified"),
        F.sum("number_of_events").cast("bigint").alias("number_of_events"),
        F.sum("event_miles").alias("event_miles"),
    ).select(*DETAIL_COLUMNS)


DRIVER_VALUES = ["name", "location", "certified"]


def refreshed_lookup_violations(spark: SparkSession, feed: DataFrame, load_drivers, load_changes, work_dir: str,
                                trigger: dict | None = None) -> DataFrame:
    """Violations with the driver's name, location and certification in force when each record arrived.

    The driver master and its dated changes (``load_drivers`` and ``load_changes``
    return them) are reloaded for every micro-batch, so new drivers and changes
    reach the running stream.  A change may be entered after records that it concerns
    have been published: the batch that first sees it publishes those records again.
    The result has the latest version of each record.
    """
    out, store, notes = f"{work_dir}/enriched", f"{work_dir}/events", f"{work_dir}/progress"
    columns = [*fleet.RECORD_KEY, "kafka_ts", "driver_id", "truck_id", "event_type"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changes = keep_lookup(load_changes().select("change_id", "changed_at", F.col("driver_id").cast("int").alias("driver_id"), *DRIVER_VALUES),
                              f"{work_dir}/lookups/changes/batch_id={batch_id}")
        spans = valid_spans(load_drivers(), changes, "driver_id", "changed_at", "change_id", DRIVER_VALUES)
        events = fleet.violations(fleet.accepted_events(new_records(batch, work_dir, batch_id), dedupe=False)).select(*columns)
        days = put_by_day(events, "kafka_ts", store, batch_id)
        fresh = get_days(spark, store, events.schema, days).where(F.col("batch_id") == batch_id)
        write_batch(changes.agg(F.max("change_id").alias("known")), notes, batch_id)
        before = note(spark, notes, batch_id)
        late = changes.where(F.col("change_id") > F.lit(before["known"] if before else None)) \
            .groupBy("driver_id").agg(F.min("changed_at").alias("since"))
        since = late.agg(F.min(F.unix_date(F.to_date("since")))).first()[0]
        if since is not None:  # records of these drivers that are out already
            stored = get_days(spark, store, events.schema, [d for d in stored_days(spark, store) if d >= since])
            fresh = fresh.unionByName(stored.where(F.col("batch_id") < batch_id).join(late, "driver_id")
                                      .where("kafka_ts >= since").select(*fresh.columns))
        write_batch(join_as_of(fresh.drop("batch_id"), spans, "driver_id", "kafka_ts"), out, batch_id)

    query = for_each_batch(feed, per_batch, f"{work_dir}/_checkpoint", trigger)
    if query.isActive:
        return query
    kept = ["driver_id", "truck_id", "event_type", *DRIVER_VALUES]
    return read_batches(spark, out).groupBy(*fleet.RECORD_KEY).agg(F.max_by(F.struct(*kept), "batch_id").alias("r")) \
        .select(*fleet.RECORD_KEY, "r.*")


def deduplicated_feed(spark: SparkSession, feed: DataFrame, work_dir: str,
                      trigger: dict | None = None) -> DataFrame:
    """Topic records with redelivered copies removed, written once each.

    Each batch writes its first deliveries under its batch id, so a batch that
    is repeated after a failure replaces its own output.
    """
    out = f"{work_dir}/records"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_records(batch, work_dir, batch_id), out, batch_id)

    query = for_each_batch(feed, per_batch, f"{work_dir}/_checkpoint", trigger)
    return query if query.isActive else read_batches(spark, out).select(*feed.columns)


def latest_per_key(spark: SparkSession, feed: DataFrame, work_dir: str,
                   trigger: dict | None = None) -> DataFrame:
    """Newest record per message key, kept in streaming state (update mode).

    The greatest (arrival time, partition, offset) wins.  Every batch writes
    the keys it changed; the current view is the newest row per key over
    those updates.
    """
    out = f"{work_dir}/updates"
    newest = F.max(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "value")).alias("r")
    agg = feed.where(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(newest)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    query = for_each_batch(agg, per_batch, f"{work_dir}/_checkpoint", trigger, output_mode="update")
    if query.isActive:
        return query
    u = read_batches(spark, out)
    cur = u.groupBy("msg_key").agg(F.max("r").alias("r"))
    return cur.select("msg_key", "r.kafka_partition", "r.kafka_offset", "r.kafka_ts", "r.value")


def trending_routes(spark: SparkSession, feed: DataFrame, work_dir: str, k: int = 3, grace_minutes: int = 10,
                    trigger: dict | None = None) -> DataFrame:
    """Top ``k`` routes by violations in each tumbling hour of event time.

    An hour closes when records arrive that came to the topic ``grace_minutes`` after its
    end.  Its ranking is published then, and once more by each later batch that brings late
    events of it.  Arrival times tell the hour, so a truck with a wrong clock closes
    nothing.  Every batch stores its counts by day and reads the days of the hours that it
    publishes only.  The result ranks all hours, open ones included.
    """
    counts_dir, rank_dir, notes = f"{work_dir}/counts", f"{work_dir}/rankings", f"{work_dir}/clock"
    schema = StructType.fromDDL("window_start timestamp, route_name string, violations bigint")

    def rank(counts: DataFrame) -> DataFrame:
        w = Window.partitionBy("window_start").orderBy(F.desc("violations"), F.asc("route_name"))
        total = counts.groupBy("window_start", "route_name").agg(F.sum("violations").cast("bigint").alias("violations"))
        return total.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = note(spark, notes, batch_id)
        was = before["clock"] if before else None
        clock = batch.agg(F.greatest(F.max(F.unix_seconds("kafka_ts")), F.lit(was).cast("bigint")).alias("clock"))
        write_batch(clock, notes, batch_id)
        now = spark.read.parquet(f"{notes}/batch_id={batch_id}").first()["clock"]
        v = fleet.violations(fleet.accepted_events(new_records(batch, work_dir, batch_id))).where(
            F.col("event_time").isNotNull() & F.col("route_name").isNotNull())
        counts = v.groupBy(F.window("event_time", "1 hour").start.alias("window_start"),
                           "route_name").agg(F.count(F.lit(1)).alias("violations"))
        days = set(put_by_day(counts, "window_start", counts_dir, batch_id))
        open_for = 3600 + 60 * grace_minutes  # from the start of an hour until it closes
        if was is not None:
            days.update(range((was - open_for) // 86_400, (now - open_for) // 86_400 + 1))
        stored = get_days(spark, counts_dir, schema, days).where(F.col("batch_id") <= batch_id)
        closes = F.unix_seconds("window_start") + open_for
        touched = F.max(F.col("batch_id") == batch_id).over(Window.partitionBy("window_start"))
        due = stored.withColumn("touched", touched).where((closes <= F.lit(now)) & (F.col("touched") | (closes > F.lit(was or 0))))
        write_batch(rank(due), rank_dir, batch_id)

    query = for_each_batch(feed, per_batch, f"{work_dir}/_checkpoint", trigger)
    if query.isActive:
        return query
    return rank(get_days(spark, counts_dir, schema)).select("window_start", "route_name", "violations", "rank")


def overspeed_braking_pairs(spark: SparkSession, feed: DataFrame, work_dir: str,
                            within_minutes: int = 10, trigger: dict | None = None) -> DataFrame:
    """Overspeed events followed within a time bound by hard braking of the same
    driver and truck.

    Both kinds of event are stored by day of event time.  A batch joins its
    new events with the stored ones of the days around them, so events pair
    however late they come and a wrong clock touches only its own day.  Time
    slots as long as the bound are part of the join key, which spreads a busy
    driver over tasks.  Redelivered copies give identical pairs, which the
    result collapses.
    """
    out, seconds = f"{work_dir}/pairs", 60 * within_minutes
    keys = ["driver_id", "truck_id"]

    def side(events: DataFrame, kind: str, name: str, slots: int) -> DataFrame:
        slot = F.floor(F.unix_seconds("event_time") / seconds)
        return events.where(F.col("event_type") == kind).select(
            *keys, F.explode(F.sequence(slot, slot + slots - 1)).alias("slot"),
            F.col("kafka_partition").alias(f"{name}_partition"), F.col("kafka_offset").alias(f"{name}_offset"),
            F.col("event_time").alias(f"{name}_time"))

    def joined(first: DataFrame, then: DataFrame) -> DataFrame:
        passed = F.unix_micros("braking_time") - F.unix_micros("overspeed_time")
        return side(first, "Overspeed", "overspeed", 2) \
            .join(side(then, "Hard Braking", "braking", 1), [*keys, "slot"]) \
            .where(passed.between(0, seconds * 1_000_000)).drop("slot")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        events = fleet.accepted_events(batch, dedupe=False).where(
            F.col("event_type").isin("Overspeed", "Hard Braking") & F.col("event_time").isNotNull()
            & F.col("driver_id").isNotNull() & F.col("truck_id").isNotNull()) \
            .select(*keys, "event_type", *fleet.RECORD_KEY, "event_time").distinct()
        stored = add_by_day(events, "event_time", f"{work_dir}/events", batch_id,
                            around=1 + seconds // 86_400)
        new, old = stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)
        write_batch(joined(new, stored).unionByName(joined(old, new)), out, batch_id)

    query = for_each_batch(feed, per_batch, f"{work_dir}/_checkpoint", trigger)
    return query if query.isActive else read_batches(spark, out).drop("batch_id").distinct()


def geo_events(spark: SparkSession, work_dir: str) -> DataFrame:
    """Located violations of known drivers that ``fleet_event_stream`` has published, summed over its batches."""
    published = read_batches(spark, f"{work_dir}/geo")
    columns = [c for c in published.columns if c not in ("events", "batch_id")]
    return published.groupBy(*columns).agg(F.sum("events").cast("bigint").alias("events"))


# --------------------------------------------------------------------------
# Web visits
# --------------------------------------------------------------------------

def visit_sessions(spark: SparkSession, lines: DataFrame, work_dir: str, gap_minutes: int = 30,
                   trigger: dict | None = None) -> DataFrame:
    """Visits of each client in the web logs, as the log lines arrive.

    Each batch stores its page hits by day, then publishes under its batch id the visits
    of its clients in the days that it touches and those around them: new ones, and earlier
    ones that its lines extend or join.  So late lines count, and a batch costs as
    much as those days, however long a client has been coming.  A visit that runs for
    more days is published as far as they reach; the result has it whole.
    """
    store = f"{work_dir}/hits"
    schema = StructType.fromDDL(weblog.HIT_COLUMNS)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        near = add_by_day(weblog.page_hits(batch), "time", store, batch_id, around=1 + gap_minutes // 1440)
        hosts = near.where(F.col("batch_id") == batch_id).select("host").distinct()
        write_batch(weblog.visits(near.join(hosts, "host", "left_semi"), gap_minutes), f"{work_dir}/visits", batch_id)

    query = for_each_batch(lines, per_batch, f"{work_dir}/_checkpoint", trigger)
    return query if query.isActive else weblog.visits(get_days(spark, store, schema), gap_minutes)


def followed_logs(spark: SparkSession, folder: str, work_dir: str, trigger: dict | None = None) -> DataFrame:
    """Requests and bytes of each log file by status, counted as servers add lines to the files in ``folder``.

    Each batch writes the counts of its own lines under its batch id; the result sums them.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = weblog.access_log_table(batch.withColumnRenamed("position", "line_no"))
        counts = parsed.groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("bytes"))
        write_batch(counts, f"{work_dir}/counts", batch_id)

    query = for_each_batch(growing_lines(spark, folder), per_batch, f"{work_dir}/_checkpoint", trigger)
    return query if query.isActive else read_batches(spark, f"{work_dir}/counts").groupBy("file_name", "status").agg(
        F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"))


# --------------------------------------------------------------------------
# Word counts
# --------------------------------------------------------------------------

def batch_word_counts(spark: SparkSession, docs: DataFrame, work_dir: str,
                      trigger: dict | None = None, text_col: str = "text") -> DataFrame:
    """Word counts per micro-batch, written under the batch id with no running total.

    Lines and tokens are produced per row, and each batch aggregates its own
    words.  A replayed batch replaces its output, and the checkpoint records
    a batch only after its output is written, so a restart continues after
    the last written batch.  Returns the batch outputs summed per word.
    """
    out = f"{work_dir}/counts"
    words = docs.select(F.explode(documents.text_lines(F.col(text_col))).alias("line")) \
        .select(F.explode(documents.space_tokens(F.col("line"))).alias("word"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("word").agg(F.count(F.lit(1)).alias("count")), out, batch_id)

    query = for_each_batch(words, per_batch, f"{work_dir}/_checkpoint", trigger)
    if query.isActive:
        return query
    return read_batches(spark, out).groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


# --------------------------------------------------------------------------
# Web users
# --------------------------------------------------------------------------

def web_user_documents(spark: SparkSession, feed: DataFrame, work_dir: str,
                       trigger: dict | None = None) -> DataFrame:
    """Parse user messages as they arrive, quarantine bad ones, upsert one document per user.

    Each batch writes its quarantined records and the documents of its own users
    to a store of current rows, where the later occurrence of a user wins.
    Returns the current documents.
    """
    store, rej_dir = f"{work_dir}/documents", f"{work_dir}/quarantine"
    order_cols = ["kafka_ts", "kafka_partition", "kafka_offset", "pos"]
    doc_cols = ["first_name", "last_name", "email", "cell", "city", "country", "age", "updated_at"]

    def latest(rows: DataFrame) -> DataFrame:
        g = rows.groupBy("username").agg(
            F.max_by(F.struct(*doc_cols), F.struct(*order_cols)).alias("d"),
            F.max(F.struct(*order_cols)).alias("o"))
        return g.select("username", "d.*", *[F.col(f"o.{c}").alias(c) for c in order_cols])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(webusers.quarantine(batch), rej_dir, batch_id)
        u = webusers.user_rows(batch).where(F.col("u.login.username").isNotNull()).select(
            F.col("u.login.username").alias("username"),
            F.col("u.name.first").alias("first_name"), F.col("u.name.last").alias("last_name"),
            F.col("u.email").alias("email"), F.col("u.cell").alias("cell"),
            F.col("u.location.city").alias("city"), F.col("u.location.country").alias("country"),
            C.parse_int("u.dob.age", "int").alias("age"), F.col("kafka_ts").alias("updated_at"),
            *order_cols)
        upsert(u, "username", latest, store, batch_id)

    query = for_each_batch(feed, per_batch, f"{work_dir}/_checkpoint", trigger)
    if query.isActive:
        return query
    schema = StructType.fromDDL(
        "username string, first_name string, last_name string, email string, cell string, city string, country string, age int, "
        "updated_at timestamp, kafka_ts timestamp, kafka_partition int, kafka_offset bigint, pos int")
    return current_rows(spark, store, schema, latest).select("username", *doc_cols)


# --------------------------------------------------------------------------
# File ingestion
# --------------------------------------------------------------------------

def ingest_text_files(spark: SparkSession, landing: str, work_dir: str, prefix: str, suffix: str,
                      max_files_per_trigger: int = 1000, trigger: dict | None = None) -> DataFrame:
    """Stream newly landed text files into a landing table of (file_name, line_no, value).

    Files are taken when their path relative to ``landing`` starts with
    ``prefix`` and ends with ``suffix``; at most ``max_files_per_trigger``
    files enter a batch.  The file source's checkpoint remembers processed
    files, so a restart never takes a file twice.  A large file is read by several
    tasks; its lines are numbered from the line counts of its parts.
    """
    root = landing.rstrip("/")
    stream = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", f"*{suffix}")
              .option("maxFilesPerTrigger", max_files_per_trigger).load(root))
    path = F.col("_metadata.file_path")
    rel = F.regexp_replace(path, r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    lines = stream.select(rel.alias("file_name"), F.col("_metadata.file_block_start").alias("part"), "value") \
        .where(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix))
    out = f"{work_dir}/lines"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # A task reads the lines of a part one after the other, so their ids rise by one.
        write_batch(batch.withColumn("at", F.monotonically_increasing_id()), out, batch_id)

    query = for_each_batch(lines, per_batch, f"{work_dir}/_checkpoint", trigger)
    return query if query.isActive else numbered_lines(read_batches(spark, out))


def numbered_lines(parts: DataFrame) -> DataFrame:
    """Number the lines of files that were read in parts: (file_name, line_no, value).

    ``parts`` has a row for each line: batch_id, file_name, part (where the part starts
    in the file), at (rises by one from line to line of a part) and value.
    """
    file = ["batch_id", "file_name"]
    sizes = parts.groupBy(*file, "part").agg(F.count(F.lit(1)).alias("lines"), F.min("at").alias("first"))
    earlier = Window.partitionBy(*file).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    return parts.join(starts, [*file, "part"]) \
        .select("file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "value")


def _escape(text: str) -> str:
    import re
    return re.escape(text)


# --------------------------------------------------------------------------
# Jobs over a data folder: the tables are read as file streams
# --------------------------------------------------------------------------

def fleet_event_stream_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, root)
    return fleet_event_stream(spark, table_stream(spark, root, "truck_feed"), t.driver_weeks,
                              t.truck_drivers, new_work_dir(spark, "fleet_event_stream"))


def fleet_geo_events_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The map output of the fleet stream."""
    ensure_utc(spark)
    t = Tables(spark, root)
    work = new_work_dir(spark, "fleet_geo_events_stream")
    fleet_event_stream(spark, table_stream(spark, root, "truck_feed"), t.driver_weeks, t.truck_drivers, work)
    return geo_events(spark, work)


def stream_refresh_driver_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed in several batches by arrival, each with the driver lookup as it is then."""
    ensure_utc(spark)
    t = Tables(spark, root)
    work = new_work_dir(spark, "stream_refresh_driver_lookup")
    for feed in arrivals(t.truck_feed, "kafka_ts", f"{work}/feed"):
        found = refreshed_lookup_violations(spark, feed, lambda: t.truck_drivers, lambda: t.truck_driver_changes, work)
    return found


def web_visit_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return visit_sessions(spark, table_stream(spark, root, "access_lines"), new_work_dir(spark, "web_visit_sessions"))


def feed_dedupe_redelivered_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return deduplicated_feed(spark, table_stream(spark, root, "truck_feed"),
                             new_work_dir(spark, "feed_dedupe_redelivered"))


def latest_event_per_driver_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return latest_per_key(spark, table_stream(spark, root, "truck_feed"),
                          new_work_dir(spark, "latest_event_per_driver"))


def trending_violation_routes_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return trending_routes(spark, table_stream(spark, root, "truck_feed"),
                           new_work_dir(spark, "trending_violation_routes"))


def overspeed_braking_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return overspeed_braking_pairs(spark, table_stream(spark, root, "truck_feed"),
                                   new_work_dir(spark, "overspeed_braking_pairs"))


def stream_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return batch_word_counts(spark, table_stream(spark, root, "documents"),
                             new_work_dir(spark, "stream_word_count"))


def resumable_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Word counts from the earliest position, stopped in the middle of the feed and restarted.

    The first run takes one file at a time and is stopped after its first batch.
    The second uses the same checkpoint and output folder and continues after
    the last batch that the first run committed.
    """
    ensure_utc(spark)
    work = new_work_dir(spark, "resumable_word_count")
    first = batch_word_counts(spark, table_stream(spark, root, "documents", max_files_per_trigger=1), work,
                              trigger={"processingTime": "0 seconds"})
    while first.isActive and not first.recentProgress and not first.status["message"].startswith("Waiting"):
        first.awaitTermination(0.2)  # until a batch is done or there is nothing to do
    first.stop()
    return batch_word_counts(spark, table_stream(spark, root, "documents"), work)


def web_user_stream_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return web_user_documents(spark, table_stream(spark, root, "user_feed"),
                              new_work_dir(spark, "web_user_stream"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the final results of the streams, for checking
# --------------------------------------------------------------------------

FEED_DEDUPE_REDELIVERED_SQL = "SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key, value FROM truck_feed"

LATEST_EVENT_PER_DRIVER_SQL = """
SELECT msg_key, kafka_partition, kafka_offset, kafka_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY kafka_ts DESC, kafka_partition DESC,
                               kafka_offset DESC) AS r
  FROM truck_feed WHERE msg_key IS NOT NULL) WHERE r = 1
"""

TRENDING_VIOLATION_ROUTES_SQL = fleet.ACCEPTED_EVENTS_SQL + """
, c AS (SELECT date_trunc('hour', event_time) AS window_start, route_name, count(*) AS violations
        FROM violations WHERE event_time IS NOT NULL AND route_name IS NOT NULL GROUP BY ALL)
SELECT window_start, route_name, violations, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY violations DESC, route_name) AS rank FROM c)
WHERE rank <= 3
"""

OVERSPEED_BRAKING_PAIRS_SQL = fleet.ACCEPTED_EVENTS_SQL + """
SELECT o.driver_id, o.truck_id, o.kafka_partition AS overspeed_partition, o.kafka_offset AS overspeed_offset,
       o.event_time AS overspeed_time, b.kafka_partition AS braking_partition, b.kafka_offset AS braking_offset,
       b.event_time AS braking_time
FROM accepted o JOIN accepted b ON o.driver_id = b.driver_id AND o.truck_id = b.truck_id
WHERE o.event_type = 'Overspeed' AND b.event_type = 'Hard Braking'
  AND b.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 10 MINUTE
"""

REFRESHED_LOOKUP_SQL = fleet.ACCEPTED_EVENTS_SQL + """
, latest AS (SELECT v.kafka_partition, v.kafka_offset, c.name, c.location, c.certified,
               row_number() OVER (PARTITION BY v.kafka_partition, v.kafka_offset ORDER BY c.changed_at DESC, c.change_id DESC) AS r
             FROM violations v JOIN truck_driver_changes c ON v.driver_id = c.driver_id AND c.changed_at <= v.kafka_ts)
SELECT v.kafka_partition, v.kafka_offset, v.driver_id, v.truck_id, v.event_type,
       CASE WHEN l.r = 1 THEN l.name ELSE d.name END AS name,
       CASE WHEN l.r = 1 THEN l.location ELSE d.location END AS location,
       CASE WHEN l.r = 1 THEN l.certified ELSE d.certified END AS certified
FROM violations v LEFT JOIN latest l ON l.r = 1 AND v.kafka_partition = l.kafka_partition AND v.kafka_offset = l.kafka_offset
LEFT JOIN drivers d ON v.driver_id = d.driver_id
"""

FLEET_GEO_EVENTS_STREAM_SQL = fleet.ACCEPTED_EVENTS_SQL + """
SELECT v.driver_id, v.truck_id, v.event_type, v.longitude, v.latitude,
       CASE WHEN v.latitude_text <> '' AND v.longitude_text <> ''
            THEN v.latitude_text || ',' || v.longitude_text END AS location,
       d.name AS driver_name, v.route_name, v.event_time, count(*) AS events
FROM violations v JOIN drivers d ON v.driver_id = d.driver_id GROUP BY ALL
"""

WEB_VISIT_SESSIONS_SQL = weblog.WEB_VISIT_SESSIONS_SQL
STREAM_WORD_COUNT_SQL = documents.WORD_COUNT_SQL
WEB_USER_STREAM_SQL = webusers.WEB_USER_STREAM_SQL
FLEET_EVENT_STREAM_SQL = fleet.FLEET_EVENT_STREAM_SQL
