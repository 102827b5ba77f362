"""Fleet jobs: truck event messages, the driver master and weekly timesheets.

A truck event message is one comma-separated line
``driverId,truckId,eventType,longitude,latitude,routeName,eventts,miles``
taken from a topic.  A topic record is identified by (kafka_partition,
kafka_offset); a redelivered record is an identical copy and counts once.

Every report is expressed as DataFrame operations.  Reports aggregate events
*before* they join the (much smaller) driver tables, so the wide fact rows
never cross a join shuffle, and map-side partial aggregation absorbs hot
drivers.  Dimension sides are deduplicated and left to adaptive execution,
which broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators.joins import bounded_broadcast
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.io import publish_messages, stored
from tidewater.sources.tables import Tables

NORMAL_EVENT = "Perfect Driving"
EVENT_FIELDS = 8
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

RECORD_KEY = ["kafka_partition", "kafka_offset"]
# What reports on violation totals and reports on single records need of an event.
VIOLATION_COLUMNS = ["driver_id", "truck_id", "event_type", "miles"]
RECORD_COLUMNS = ["driver_id", "event_type", "event_time_text"]


# --------------------------------------------------------------------------
# Parsing
# --------------------------------------------------------------------------

def unique_records(feed: DataFrame) -> DataFrame:
    """One row per topic record (kafka_partition, kafka_offset).

    Copies of a record are identical rows, so a hash distinct over the row
    removes them: it combines map-side and its shuffle is hashed on the whole
    record (offsets included), which spreads evenly even when one driver
    sends a large share of the messages.
    """
    return feed.distinct()


def parse_events(records: DataFrame) -> DataFrame:
    """Split and type every message; keeps all records and adds ``field_count``.

    Text fields stay as written; numbers are parsed after stripping characters
    up to U+0020 and are null when they do not parse.
    """
    f = C.split_fields("value", ",")
    parsed = records.withColumn("_f", f)
    return parsed.select(
        *RECORD_KEY,
        "kafka_ts",
        "msg_key",
        "value",
        F.size("_f").alias("field_count"),
        C.parse_int(C.field(F.col("_f"), 0)).alias("driver_id"),
        C.parse_int(C.field(F.col("_f"), 1)).alias("truck_id"),
        C.field(F.col("_f"), 2).alias("event_type"),
        C.parse_double(C.field(F.col("_f"), 3)).alias("longitude"),
        C.parse_double(C.field(F.col("_f"), 4)).alias("latitude"),
        C.field(F.col("_f"), 3).alias("longitude_text"),
        C.field(F.col("_f"), 4).alias("latitude_text"),
        C.field(F.col("_f"), 5).alias("route_name"),
        C.field(F.col("_f"), 6).alias("event_time_text"),
        C.parse_timestamp(C.field(F.col("_f"), 6), EVENT_TIME_FORMAT).alias("event_time"),
        C.parse_double(C.field(F.col("_f"), 7)).alias("miles"),
    )


def accepted_events(feed: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Unique records whose message has exactly eight fields, typed.

    With ``columns`` only those are kept beside the record key, and copies are
    removed after parsing: the shuffle then carries a few typed values in
    place of the whole message.

    Reports whose result is a set of values derived from the message (a
    distinct or a set per key) pass ``dedupe=False``: a redelivered copy
    yields the same values and the set absorbs it, which saves a shuffle of
    the whole feed.
    """
    if dedupe and columns:
        events = parse_events(feed).where(F.col("field_count") == EVENT_FIELDS)
        return events.select(*dict.fromkeys([*RECORD_KEY, *columns])).distinct()
    records = unique_records(feed) if dedupe else feed
    return parse_events(records).where(F.col("field_count") == EVENT_FIELDS)


def violations(events: DataFrame) -> DataFrame:
    """Accepted events other than normal driving (exact, case-sensitive type)."""
    return events.where(~F.col("event_type").eqNullSafe(F.lit(NORMAL_EVENT)))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Records that are not valid events, with the reason, for the quarantine table."""
    parsed = parse_events(unique_records(feed))
    return parsed.where(
        F.col("value").isNull() | (F.col("field_count") != EVENT_FIELDS)
    ).select(
        *RECORD_KEY,
        "value",
        F.when(F.col("value").isNotNull(), F.col("field_count")).cast("int").alias("field_count"),
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .otherwise(F.lit("wrong_field_count"))
        .alias("reason"),
    )


def feed_counts(feed: DataFrame) -> DataFrame:
    """Records read, accepted and rejected (one row), for monitoring the quarantine."""
    parsed = parse_events(feed).select(*RECORD_KEY, "field_count").distinct()
    ok = F.col("field_count") == EVENT_FIELDS
    return parsed.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("accepted"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("rejected"),
    )


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def unique_drivers(drivers: DataFrame) -> DataFrame:
    """The driver master with identical copies of a row collapsed."""
    return drivers.dropDuplicates(["driver_id"])


def timesheet_totals(weeks: DataFrame) -> DataFrame:
    """Lifetime hours and miles and the number of distinct weeks, per driver."""
    return weeks.groupBy("driver_id").agg(
        F.sum("hours").cast("bigint").alias("total_hours"),
        F.sum("miles").cast("bigint").alias("total_miles"),
        F.count_distinct("week").alias("weeks_reported"),
    )


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def fleet_violations(events: DataFrame) -> DataFrame:
    """Distinct (driver, truck, type, route, event time text) of the violations."""
    return violations(events).select(
        "driver_id", "truck_id", "event_type", "route_name",
        F.col("event_time_text").alias("event_time"),
    ).distinct()


def located_violations(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Violations of known drivers with name, coordinates, a 'lat,lon' point and time, and
    how many records say the same, ``events``."""
    names = unique_drivers(drivers).select("driver_id", F.col("name").alias("driver_name"))
    found = violations(events).where(F.col("driver_id").isNotNull()).groupBy(
        "driver_id", "truck_id", "event_type", "longitude", "latitude",
        C.geo_point("latitude_text", "longitude_text").alias("location"), "route_name", "event_time",
    ).agg(F.count(F.lit(1)).alias("events"))
    return found.join(names, "driver_id").select(
        "driver_id", "truck_id", "event_type", "longitude", "latitude", "location", "driver_name", "route_name", "event_time", "events")


def fleet_geo_events(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Violations of known drivers on the map, each once."""
    return located_violations(events, drivers).drop("events")


def _violation_groups(events: DataFrame) -> DataFrame:
    return violations(events).groupBy("driver_id", "truck_id", "event_type").agg(
        F.count(F.lit(1)).alias("number_of_events"),
        F.sum("miles").alias("event_miles"),
    )


def fleet_violation_counts(events: DataFrame, weeks: DataFrame) -> DataFrame:
    """Violations per driver, truck and type beside lifetime timesheet totals."""
    totals = timesheet_totals(weeks).select("driver_id", "total_hours", "total_miles")
    groups = _violation_groups(events).where(F.col("driver_id").isNotNull())
    return groups.join(totals, "driver_id", "inner").select(
        "driver_id", "truck_id", "event_type", "total_hours", "total_miles",
        F.col("number_of_events").alias("events"),
    )


def fleet_violation_details(events: DataFrame, weeks: DataFrame, drivers: DataFrame) -> DataFrame:
    """The flagship report: violation counts and miles with driver attributes and totals.

    current_miles is the summed miles truncated toward zero; avg_driven is that
    sum divided by the number of events (null miles count in the divisor),
    truncated.
    """
    totals = timesheet_totals(weeks).select("driver_id", "total_hours", "total_miles")
    attrs = unique_drivers(drivers).select("driver_id", "name", "location", "certified")
    groups = _violation_groups(events).where(F.col("driver_id").isNotNull())
    joined = groups.join(totals, "driver_id", "inner").join(attrs, "driver_id", "left")
    return joined.select(
        "driver_id", "name", "location", "certified", "truck_id", "event_type",
        "total_hours", "total_miles", "number_of_events",
        F.col("event_miles").try_cast("int").alias("current_miles"),
        (F.col("event_miles") / F.col("number_of_events")).try_cast("int").alias("avg_driven"),
    )


def fleet_driver_pay(weeks: DataFrame, drivers: DataFrame,
                     hourly_rate: float = 25.0, mile_rate: float = 0.5) -> DataFrame:
    """Weekly pay: hours × rate for drivers certified exactly 'Y', else miles × rate."""
    week = weeks.groupBy("driver_id", "week").agg(
        F.sum("hours").cast("bigint").alias("hours"),
        F.sum("miles").cast("bigint").alias("miles"),
    )
    attrs = unique_drivers(drivers).select("driver_id", "name", "certified", "wage")
    out = week.join(attrs, "driver_id", "inner")
    pay = F.when(
        F.col("certified") == F.lit("Y"), F.col("hours").cast("double") * F.lit(hourly_rate)
    ).otherwise(F.col("miles").cast("double") * F.lit(mile_rate))
    return out.select("driver_id", "name", "certified", "wage", "week", "hours", "miles",
                      pay.alias("pay"))


def driver_timesheet_totals(weeks: DataFrame) -> DataFrame:
    return timesheet_totals(weeks)


def fleet_driver_coverage(drivers: DataFrame, weeks: DataFrame, events: DataFrame) -> DataFrame:
    """Which driver ids occur in the master, the timesheets and the accepted events.

    The three sources are tagged, unioned and grouped once; each contributes
    map-side partial aggregates only.
    """
    one, zero = F.lit(1), F.lit(0)
    tagged = (
        drivers.select("driver_id", one.alias("m"), zero.alias("t"), zero.alias("e"))
        .unionByName(weeks.select("driver_id", zero.alias("m"), one.alias("t"), zero.alias("e")))
        .unionByName(events.select("driver_id", zero.alias("m"), zero.alias("t"), one.alias("e")))
    )
    return tagged.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        (F.max("m") == 1).alias("in_master"),
        (F.max("t") == 1).alias("has_timesheet"),
        F.sum("e").cast("bigint").alias("events"),
    )


def certified_driver_violations(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Violation records of drivers whose master row says certified exactly 'Y'."""
    certified = drivers.where(F.col("certified") == F.lit("Y")).select("driver_id").distinct()
    return violations(events).join(certified, "driver_id", "left_semi").select(
        *RECORD_KEY, "driver_id", "event_type", F.col("event_time_text").alias("event_time"),
    )


def unknown_driver_events(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Accepted events whose driver has no master row (null drivers included)."""
    known = drivers.select("driver_id").where(F.col("driver_id").isNotNull()).distinct()
    return events.join(known, "driver_id", "left_anti").select(
        *RECORD_KEY, "driver_id", "event_type", F.col("event_time_text").alias("event_time"),
    )


def driver_violation_rate(events: DataFrame, weeks: DataFrame) -> DataFrame:
    """Violations per thousand timesheet miles for every driver with a timesheet."""
    miles = weeks.groupBy("driver_id").agg(F.sum("miles").cast("bigint").alias("total_miles"))
    counts = violations(events).where(F.col("driver_id").isNotNull()) \
        .groupBy("driver_id").agg(F.count(F.lit(1)).alias("violations"))
    out = miles.join(counts, "driver_id", "left")
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    rate = F.when(F.col("total_miles") != 0, n.cast("double") * 1000.0 / F.col("total_miles"))
    return out.select("driver_id", "total_miles", n.alias("violations"), rate.alias("rate"))


def daily_route_violations(events: DataFrame) -> DataFrame:
    """Violations and distinct drivers per route, UTC day and event type.

    A single distinct aggregate plans as a partial aggregation on
    (keys, driver) followed by a count per key, so no group is gathered raw.
    """
    v = violations(events).where(F.col("event_time").isNotNull()) \
        .withColumn("day", F.to_date("event_time"))
    return v.groupBy("route_name", "day", "event_type").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("driver_id").alias("drivers"),
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Per event day: all, late (over a minute) and very late (over an hour) arrivals."""
    e = events.where(F.col("event_time").isNotNull())
    delay = F.unix_micros("kafka_ts") - F.unix_micros("event_time")
    e = e.select(F.to_date("event_time").alias("day"), delay.alias("_delay"))
    return e.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_delay") > 60_000_000).alias("late"),
        F.count_if(F.col("_delay") > 3_600_000_000).alias("very_late"),
        F.floor(F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def driver_event_mix(events: DataFrame) -> DataFrame:
    """Per driver a map from event type to count, and the total."""
    e = events.where(F.col("driver_id").isNotNull())
    per_type = e.groupBy("driver_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    entries = F.filter(
        F.collect_list(F.struct("event_type", "n")), lambda s: s["event_type"].isNotNull()
    )
    return per_type.groupBy("driver_id").agg(
        F.map_from_entries(F.array_sort(entries)).alias("event_counts"),
        F.sum("n").cast("bigint").alias("total"),
    )


def driver_route_sets(events: DataFrame) -> DataFrame:
    """Per driver the sorted routes driven, with violations, and clean.

    Two aggregations: (driver, route) pairs with a violation flag, then per
    driver.  ``collect_list`` skips null routes, so a driver whose events
    have no route still gets a row with empty arrays.
    """
    e = events.where(F.col("driver_id").isNotNull())
    is_violation = ~F.col("event_type").eqNullSafe(F.lit(NORMAL_EVENT))
    per_route = e.groupBy("driver_id", "route_name").agg(F.max(is_violation.cast("int")).alias("v"))
    grouped = per_route.groupBy("driver_id").agg(
        F.array_sort(F.collect_list("route_name")).alias("routes"),
        F.array_sort(F.collect_list(F.when(F.col("v") == 1, F.col("route_name")))).alias("violation_routes"),
    )
    return grouped.select(
        "driver_id", "routes", "violation_routes",
        F.array_sort(F.array_except("routes", "violation_routes")).alias("clean_routes"),
        F.size("routes").alias("n_routes"),
    )


def driver_route_review(events: DataFrame) -> DataFrame:
    """Per driver, routes compared as sets: where they drove cleanly, where
    they had violations, both, and a review order for a safety officer.

    One aggregation to (driver, route) counts, one per driver to two sorted
    route lists; the rest are array functions on those lists in the same
    stage: union (all routes), intersection (mixed), difference (violation
    only and clean only), a filter (routes with two or more violations),
    concatenation (the review order: violation-only, then mixed, then clean
    routes) and the route list as text.  A null event type counts as a
    violation; null routes are left out, so a driver with no named route has
    empty lists.
    """
    e = events.where(F.col("driver_id").isNotNull())
    is_normal = F.col("event_type").eqNullSafe(F.lit(NORMAL_EVENT))
    per_route = e.groupBy("driver_id", "route_name").agg(
        F.count_if(is_normal).alias("ok"), F.count_if(~is_normal).alias("bad"))
    named = F.col("route_name").isNotNull()
    grouped = per_route.groupBy("driver_id").agg(
        F.array_sort(F.collect_list(F.when(named & (F.col("ok") > 0), F.col("route_name")))).alias("normal_routes"),
        F.array_sort(F.collect_list(F.when(named & (F.col("bad") > 0), F.col("route_name")))).alias("violation_routes"),
        F.collect_list(F.when(named, F.struct("route_name", "bad"))).alias("_counts"),
    )
    normal, bad = F.col("normal_routes"), F.col("violation_routes")
    violation_only = F.array_sort(F.array_except(bad, normal))
    mixed = F.array_sort(F.array_intersect(bad, normal))
    clean_only = F.array_sort(F.array_except(normal, bad))
    all_routes = F.array_sort(F.array_union(normal, bad))
    repeat = F.array_sort(F.transform(F.filter("_counts", lambda c: c["bad"] >= 2), lambda c: c["route_name"]))
    return grouped.select(
        "driver_id", "normal_routes", "violation_routes",
        all_routes.alias("all_routes"), mixed.alias("mixed_routes"),
        violation_only.alias("violation_only_routes"), repeat.alias("repeat_violation_routes"),
        F.concat(violation_only, mixed, clean_only).alias("review_order"),
        F.array_join(all_routes, "|").alias("route_list"),
        F.size(all_routes).alias("n_routes"),
    )


def driver_violation_mix(events: DataFrame, focus: str = "Overspeed") -> DataFrame:
    """Per driver the event-count map edited for a violation review.

    From ``driver_event_mix``'s map (event type to count): the normal
    event's key removed, the violation total added under the key
    ``all violations`` (any existing entry of that key removed first, so the
    merge never meets a duplicate key), and a look-up of one ``focus``
    event type (0 when the driver has none).
    """
    mix = driver_event_mix(events)
    total_key = "all violations"
    violations = F.map_filter("event_counts", lambda k, v: k != F.lit(NORMAL_EVENT))
    violation_total = F.aggregate(F.map_values(violations), F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    merged = F.map_concat(
        F.map_filter(violations, lambda k, v: k != F.lit(total_key)),
        F.create_map(F.lit(total_key), violation_total),
    )
    return mix.select(
        "driver_id", violations.alias("violation_counts"), merged.alias("review_counts"),
        F.coalesce(F.try_element_at("event_counts", F.lit(focus)), F.lit(0).cast("bigint")).alias("focus_events"),
        "total",
    )


def distinct_trucks_per_route(events: DataFrame) -> DataFrame:
    """Distinct trucks per route.

    The (route, truck) pairs are few, so the count is exact at the cost of a
    partial aggregation; exact counts satisfy any error bound.  ``count``
    skips the null truck, so a route seen only without a truck counts 0.
    """
    pairs = events.where(F.col("route_name").isNotNull()).select("route_name", "truck_id").distinct()
    return pairs.groupBy("route_name").agg(F.count("truck_id").alias("trucks"))


def violation_messages(events: DataFrame, weeks: DataFrame) -> DataFrame:
    """Keyed JSON messages of per-driver violation counts, for a topic or file sink.

    ``to_json`` writes compact JSON in field order and leaves out null fields.
    """
    timesheet_drivers = weeks.select("driver_id").distinct()
    groups = violations(events).where(F.col("driver_id").isNotNull()) \
        .groupBy("driver_id", "truck_id", "event_type").agg(F.count(F.lit(1)).alias("events"))
    groups = groups.join(timesheet_drivers, "driver_id", "left_semi")
    return groups.select(
        F.col("driver_id").cast("string").alias("key"),
        F.to_json(F.struct("driver_id", "truck_id", "event_type", "events")).alias("value"),
    )


def hot_key_spread(feed: DataFrame, buckets: int = 8, hot_share: float = 0.01) -> DataFrame:
    """Salt buckets for hot message keys and the resulting load per salted key.

    A key is hot when it holds more than ``hot_share`` of all rows; its rows
    are spread over ``buckets`` by offset.  Counting happens once, per
    (key, offset bucket), with map-side combining; everything after works on
    that small table.
    """
    per_bucket = feed.groupBy(
        "msg_key", F.pmod("kafka_offset", F.lit(buckets)).cast("int").alias("b")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = per_bucket.select(F.sum("n")).scalar()
    per_key = per_bucket.groupBy("msg_key").agg(F.sum("n").alias("key_rows"))
    hot_keys = per_key.where(F.col("key_rows") > total * F.lit(hot_share)) \
        .select(F.col("msg_key").alias("_hot_key"), F.lit(True).alias("hot"))
    marked = per_bucket.join(hot_keys, F.col("msg_key").eqNullSafe(F.col("_hot_key")), "left") \
        .select("msg_key", "b", "n", F.coalesce("hot", F.lit(False)).alias("hot"))
    bucket = F.when(F.col("hot"), F.col("b")).otherwise(F.lit(0))
    out = marked.groupBy("msg_key", bucket.alias("bucket"), "hot").agg(
        F.sum("n").cast("bigint").alias("records")
    )
    return out.select(
        "msg_key", "bucket",
        F.concat(F.col("msg_key"), F.lit("#"), F.col("bucket").cast("string")).alias("salted_key"),
        "hot", "records",
    )


def replay_from_offsets(feed: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after a per-partition start offset; other partitions give nothing.

    ``starts`` is a small (kafka_partition, start_offset) table, one row per
    partition of the topic; it is broadcast once a capped count confirms that.
    """
    s = bounded_broadcast(starts.select("kafka_partition", "start_offset"))
    picked = feed.join(s, "kafka_partition", "inner").where(
        F.col("kafka_offset") >= F.col("start_offset")
    )
    return unique_records(picked.select("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"))


def retention_window(feed: DataFrame, now: str, keep_hours: float) -> DataFrame:
    """Messages that arrived at or after ``now - keep``; the filter reaches the scan."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(keep_hours * 3600.0))
    return feed.where(F.col("kafka_ts") >= cutoff)


# --------------------------------------------------------------------------
# Jobs over a data folder: (spark, root) -> DataFrame
# --------------------------------------------------------------------------

def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def fleet_violation_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet_violation_details(accepted_events(t.truck_feed, columns=VIOLATION_COLUMNS),
                                   t.driver_weeks, t.truck_drivers)


def fleet_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_violations(accepted_events(_tables(spark, root).truck_feed, dedupe=False))


def fleet_geo_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet_geo_events(accepted_events(t.truck_feed, dedupe=False), t.truck_drivers)


def fleet_violation_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet_violation_counts(accepted_events(t.truck_feed, columns=VIOLATION_COLUMNS), t.driver_weeks)


def fleet_driver_pay_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet_driver_pay(t.driver_weeks, t.truck_drivers)


def driver_timesheet_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return timesheet_totals(_tables(spark, root).driver_weeks)


def fleet_driver_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet_driver_coverage(t.truck_drivers, t.driver_weeks, accepted_events(t.truck_feed, columns=["driver_id"]))


def fleet_feed_rejects_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The quarantine table written to ``out``; the counts of records read, accepted and rejected lie beside it."""
    feed, out = _tables(spark, root).truck_feed, out or new_work_dir(spark, "feed_rejects")
    stored(feed_counts(feed), f"{out}/counts")
    return stored(feed_rejects(feed), f"{out}/rejects")


def certified_driver_violations_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return certified_driver_violations(accepted_events(t.truck_feed, columns=RECORD_COLUMNS), t.truck_drivers)


def unknown_driver_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return unknown_driver_events(accepted_events(t.truck_feed, columns=RECORD_COLUMNS), t.truck_drivers)


def driver_violation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return driver_violation_rate(accepted_events(t.truck_feed, columns=["driver_id", "event_type"]), t.driver_weeks)


def daily_route_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_route_violations(accepted_events(
        _tables(spark, root).truck_feed, columns=["driver_id", "event_type", "route_name", "event_time"]))


def late_event_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_event_report(accepted_events(_tables(spark, root).truck_feed, columns=["kafka_ts", "event_time"]))


def driver_event_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_event_mix(accepted_events(_tables(spark, root).truck_feed, columns=["driver_id", "event_type"]))


def driver_route_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_route_sets(accepted_events(_tables(spark, root).truck_feed, dedupe=False))


def driver_route_review_job(spark: SparkSession, root: str) -> DataFrame:
    # Counts of violations per route need each topic record once.
    return driver_route_review(accepted_events(
        _tables(spark, root).truck_feed, columns=["driver_id", "event_type", "route_name"]))


def driver_violation_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_violation_mix(accepted_events(_tables(spark, root).truck_feed, columns=["driver_id", "event_type"]))


def distinct_trucks_per_route_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_trucks_per_route(accepted_events(_tables(spark, root).truck_feed, dedupe=False))


def violation_messages_job(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Publish the messages to ``out`` as one batch, which replaces an earlier run of it, and return them."""
    t, out = _tables(spark, root), out or new_work_dir(spark, "violation_messages")
    messages = violation_messages(accepted_events(t.truck_feed, columns=VIOLATION_COLUMNS), t.driver_weeks)
    publish_messages(messages, out, batch_id)
    return spark.read.schema(messages.schema).json(f"{out}/batch_id={batch_id}")


def hot_key_spread_job(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    return hot_key_spread(_tables(spark, root).truck_feed, buckets)


def default_replay_starts(spark: SparkSession, partitions: int = 4) -> DataFrame:
    """Start offset 0 for partitions 0..partitions-1."""
    return spark.createDataFrame(
        [(p, 0) for p in range(partitions)], "kafka_partition int, start_offset bigint"
    )


def replay_from_offsets_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return replay_from_offsets(t.truck_feed, default_replay_starts(spark))


def retention_window_job(spark: SparkSession, root: str,
                         now: str = "2026-03-30 00:00:00", keep_hours: float = 72) -> DataFrame:
    return retention_window(_tables(spark, root).truck_feed, now, keep_hours)


def fleet_feed_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_counts(_tables(spark, root).truck_feed)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return, for checking
# --------------------------------------------------------------------------

def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_int(x: str) -> str:
    s = _sql_strip(x)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END"


def _sql_double(x: str) -> str:
    s = _sql_strip(x)
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


# Accepted events: unique records whose message splits into exactly eight fields.
ACCEPTED_EVENTS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM truck_feed),
split AS (SELECT *, string_split(value, ',') AS f FROM recs WHERE value IS NOT NULL),
accepted AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_key,
         {_sql_int('f[1]')} AS driver_id, {_sql_int('f[2]')} AS truck_id, f[3] AS event_type,
         {_sql_double('f[4]')} AS longitude, {_sql_double('f[5]')} AS latitude,
         f[4] AS longitude_text, f[5] AS latitude_text, f[6] AS route_name,
         f[7] AS event_time_text, try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS event_time,
         {_sql_double('f[8]')} AS miles
  FROM split WHERE len(f) = 8),
violations AS (SELECT * FROM accepted WHERE event_type IS DISTINCT FROM 'Perfect Driving'),
totals AS (SELECT driver_id, CAST(sum(hours) AS BIGINT) AS total_hours,
                  CAST(sum(miles) AS BIGINT) AS total_miles
           FROM driver_weeks GROUP BY driver_id),
drivers AS (SELECT DISTINCT * FROM truck_drivers)
"""

FLEET_VIOLATION_DETAILS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT v.driver_id, d.name, d.location, d.certified, v.truck_id, v.event_type,
       t.total_hours, t.total_miles, count(*) AS number_of_events,
       CAST(trunc(sum(v.miles)) AS INTEGER) AS current_miles,
       CAST(trunc(sum(v.miles) / count(*)) AS INTEGER) AS avg_driven
FROM violations v JOIN totals t ON v.driver_id = t.driver_id
LEFT JOIN drivers d ON v.driver_id = d.driver_id
GROUP BY v.driver_id, d.name, d.location, d.certified, v.truck_id, v.event_type,
         t.total_hours, t.total_miles
"""

FLEET_VIOLATIONS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT DISTINCT driver_id, truck_id, event_type, route_name, event_time_text AS event_time
FROM violations
"""

FLEET_VIOLATION_COUNTS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT v.driver_id, v.truck_id, v.event_type, t.total_hours, t.total_miles, count(*) AS events
FROM violations v JOIN totals t ON v.driver_id = t.driver_id
GROUP BY ALL
"""

FLEET_GEO_EVENTS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT DISTINCT v.driver_id, v.truck_id, v.event_type, v.longitude, v.latitude,
       CASE WHEN v.latitude_text <> '' AND v.longitude_text <> ''
            THEN v.latitude_text || ',' || v.longitude_text END AS location,
       d.name AS driver_name, v.route_name, v.event_time
FROM violations v JOIN drivers d ON v.driver_id = d.driver_id
"""

FLEET_DRIVER_PAY_SQL = """
WITH w AS (SELECT driver_id, week, CAST(sum(hours) AS BIGINT) AS hours,
                  CAST(sum(miles) AS BIGINT) AS miles FROM driver_weeks GROUP BY ALL),
d AS (SELECT DISTINCT * FROM truck_drivers)
SELECT w.driver_id, d.name, d.certified, d.wage, w.week, w.hours, w.miles,
       CASE WHEN d.certified = 'Y' THEN w.hours * 25.0 ELSE w.miles * 0.5 END AS pay
FROM w JOIN d ON w.driver_id = d.driver_id
"""

DRIVER_TIMESHEET_TOTALS_SQL = """
SELECT driver_id, CAST(sum(hours) AS BIGINT) AS total_hours, CAST(sum(miles) AS BIGINT) AS total_miles,
       count(DISTINCT week) AS weeks_reported
FROM driver_weeks GROUP BY driver_id
"""

FLEET_FEED_REJECTS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, value,
       CASE WHEN value IS NOT NULL THEN len(string_split(value, ',')) END AS field_count,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'wrong_field_count' END AS reason
FROM truck_feed WHERE value IS NULL OR len(string_split(value, ',')) <> 8
"""

FLEET_DRIVER_COVERAGE_SQL = ACCEPTED_EVENTS_SQL + """
, ids AS (SELECT driver_id FROM truck_drivers UNION SELECT driver_id FROM driver_weeks
          UNION SELECT driver_id FROM accepted)
SELECT i.driver_id,
       i.driver_id IN (SELECT driver_id FROM truck_drivers WHERE driver_id IS NOT NULL) AS in_master,
       i.driver_id IN (SELECT driver_id FROM driver_weeks WHERE driver_id IS NOT NULL) AS has_timesheet,
       (SELECT count(*) FROM accepted a WHERE a.driver_id = i.driver_id) AS events
FROM ids i WHERE i.driver_id IS NOT NULL
"""

CERTIFIED_DRIVER_VIOLATIONS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT kafka_partition, kafka_offset, driver_id, event_type, event_time_text AS event_time
FROM violations WHERE driver_id IN (SELECT driver_id FROM truck_drivers WHERE certified = 'Y')
"""

UNKNOWN_DRIVER_EVENTS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT kafka_partition, kafka_offset, driver_id, event_type, event_time_text AS event_time
FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM truck_drivers d WHERE d.driver_id = a.driver_id)
"""

DRIVER_VIOLATION_RATE_SQL = ACCEPTED_EVENTS_SQL + """
, vc AS (SELECT driver_id, count(*) AS n FROM violations GROUP BY driver_id)
SELECT t.driver_id, t.total_miles, coalesce(vc.n, 0) AS violations,
       CASE WHEN t.total_miles <> 0 THEN coalesce(vc.n, 0) * 1000.0 / t.total_miles END AS rate
FROM totals t LEFT JOIN vc ON t.driver_id = vc.driver_id
"""

DAILY_ROUTE_VIOLATIONS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT route_name, CAST(event_time AS DATE) AS day, event_type, count(*) AS violations,
       count(DISTINCT driver_id) AS drivers
FROM violations WHERE event_time IS NOT NULL GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = ACCEPTED_EVENTS_SQL + """
, d AS (SELECT CAST(event_time AS DATE) AS day,
               epoch_us(kafka_ts) - epoch_us(CAST(event_time AS TIMESTAMPTZ)) AS delay
        FROM accepted WHERE event_time IS NOT NULL)
SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 60000000) AS late,
       count(*) FILTER (WHERE delay > 3600000000) AS very_late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""

DISTINCT_TRUCKS_PER_ROUTE_SQL = ACCEPTED_EVENTS_SQL + """
SELECT route_name, count(DISTINCT truck_id) AS trucks FROM accepted
WHERE route_name IS NOT NULL GROUP BY route_name
"""

FEED_REPLAY_FROM_OFFSETS_SQL = """
SELECT DISTINCT * FROM truck_feed WHERE kafka_partition BETWEEN 0 AND 3 AND kafka_offset >= 0
"""

FEED_RETENTION_WINDOW_SQL = """
SELECT * FROM truck_feed WHERE kafka_ts >= TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 72 HOUR
"""

# The streaming fleet job's final result: per (driver, truck, type) among violations of
# drivers with a timesheet, the driver's attributes, the record count and summed miles.
FLEET_EVENT_STREAM_SQL = ACCEPTED_EVENTS_SQL + """
SELECT v.driver_id, v.truck_id, v.event_type, d.name, d.location, d.certified,
       count(*) AS number_of_events, sum(v.miles) AS event_miles
FROM violations v LEFT JOIN drivers d ON v.driver_id = d.driver_id
WHERE v.driver_id IN (SELECT driver_id FROM driver_weeks)
GROUP BY v.driver_id, v.truck_id, v.event_type, d.name, d.location, d.certified
"""


DRIVER_EVENT_MIX_SQL = ACCEPTED_EVENTS_SQL + """
, per_type AS (SELECT driver_id, event_type, count(*) AS n FROM accepted
               WHERE driver_id IS NOT NULL GROUP BY ALL)
SELECT driver_id,
       map_from_entries(list(struct_pack(k := event_type, v := n) ORDER BY event_type)
                        FILTER (WHERE event_type IS NOT NULL)) AS event_counts,
       CAST(sum(n) AS BIGINT) AS total
FROM per_type GROUP BY driver_id
"""

DRIVER_ROUTE_SETS_SQL = ACCEPTED_EVENTS_SQL + """
, d AS (SELECT driver_id,
               coalesce(list_sort(list(DISTINCT route_name) FILTER (WHERE route_name IS NOT NULL)),
                        []) AS routes,
               coalesce(list_sort(list(DISTINCT route_name) FILTER (
                   WHERE route_name IS NOT NULL AND event_type IS DISTINCT FROM 'Perfect Driving')),
                        []) AS violation_routes
        FROM accepted WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT driver_id, routes, violation_routes,
       list_sort(list_filter(routes, lambda r: NOT list_contains(violation_routes, r))) AS clean_routes,
       CAST(len(routes) AS INTEGER) AS n_routes
FROM d
"""

DRIVER_ROUTE_REVIEW_SQL = ACCEPTED_EVENTS_SQL + """
, d AS (SELECT driver_id,
               coalesce(list_sort(list(DISTINCT route_name) FILTER (
                   WHERE route_name IS NOT NULL AND event_type IS NOT DISTINCT FROM 'Perfect Driving')),
                        []) AS normal_routes,
               coalesce(list_sort(list(DISTINCT route_name) FILTER (
                   WHERE route_name IS NOT NULL AND event_type IS DISTINCT FROM 'Perfect Driving')),
                        []) AS violation_routes
        FROM accepted WHERE driver_id IS NOT NULL GROUP BY driver_id),
r AS (SELECT driver_id, list_sort(list(route_name)) AS repeat_violation_routes
      FROM (SELECT driver_id, route_name FROM accepted
            WHERE driver_id IS NOT NULL AND route_name IS NOT NULL
              AND event_type IS DISTINCT FROM 'Perfect Driving'
            GROUP BY ALL HAVING count(*) >= 2)
      GROUP BY driver_id),
s AS (SELECT driver_id, normal_routes, violation_routes,
             list_sort(list_distinct(list_concat(normal_routes, violation_routes))) AS all_routes,
             list_sort(list_filter(violation_routes, lambda x: list_contains(normal_routes, x))) AS mixed_routes,
             list_sort(list_filter(violation_routes, lambda x: NOT list_contains(normal_routes, x)))
                 AS violation_only_routes,
             list_sort(list_filter(normal_routes, lambda x: NOT list_contains(violation_routes, x))) AS clean_only
      FROM d)
SELECT s.driver_id, normal_routes, violation_routes, all_routes, mixed_routes, violation_only_routes,
       coalesce(r.repeat_violation_routes, []) AS repeat_violation_routes,
       list_concat(list_concat(violation_only_routes, mixed_routes), clean_only) AS review_order,
       array_to_string(all_routes, '|') AS route_list,
       CAST(len(all_routes) AS INTEGER) AS n_routes
FROM s LEFT JOIN r ON s.driver_id = r.driver_id
"""

DRIVER_VIOLATION_MIX_SQL = ACCEPTED_EVENTS_SQL + """
, per_type AS (SELECT driver_id, event_type, count(*) AS n FROM accepted
               WHERE driver_id IS NOT NULL GROUP BY ALL),
m AS (SELECT driver_id,
             map_from_entries(list(struct_pack(k := event_type, v := n) ORDER BY event_type) FILTER (
                 WHERE event_type IS NOT NULL AND event_type <> 'Perfect Driving')) AS violation_counts,
             CAST(coalesce(sum(n) FILTER (WHERE event_type IS NOT NULL AND event_type <> 'Perfect Driving'), 0)
                  AS BIGINT) AS vtotal,
             CAST(coalesce(sum(n) FILTER (WHERE event_type = 'Overspeed'), 0) AS BIGINT) AS focus_events,
             CAST(sum(n) AS BIGINT) AS total
      FROM per_type GROUP BY driver_id)
SELECT driver_id, violation_counts,
       map_concat(violation_counts, MAP {'all violations': vtotal}) AS review_counts,
       focus_events, total
FROM m
"""

VIOLATION_MESSAGES_SQL = ACCEPTED_EVENTS_SQL + """
, g AS (SELECT driver_id, truck_id, event_type, count(*) AS events FROM violations
        WHERE driver_id IN (SELECT driver_id FROM driver_weeks) GROUP BY ALL)
SELECT CAST(driver_id AS VARCHAR) AS key,
       '{' || concat_ws(',', '"driver_id":' || driver_id,
                        CASE WHEN truck_id IS NOT NULL THEN '"truck_id":' || truck_id END,
                        CASE WHEN event_type IS NOT NULL THEN '"event_type":' || to_json(event_type) END,
                        '"events":' || events) || '}' AS value
FROM g
"""

HOT_KEY_SPREAD_SQL = """
WITH k AS (SELECT msg_key, count(*) > 0.01 * (SELECT count(*) FROM truck_feed) AS hot
           FROM truck_feed GROUP BY msg_key),
b AS (SELECT f.msg_key, k.hot,
             CASE WHEN k.hot THEN CAST(((f.kafka_offset % 8) + 8) % 8 AS INTEGER) ELSE 0 END AS bucket
      FROM truck_feed f JOIN k ON f.msg_key IS NOT DISTINCT FROM k.msg_key)
SELECT msg_key, bucket, msg_key || '#' || CAST(bucket AS VARCHAR) AS salted_key, hot, count(*) AS records
FROM b GROUP BY msg_key, bucket, hot
"""

FLEET_FEED_COUNTS_SQL = """
SELECT count(*) AS records_read,
       count(*) FILTER (WHERE value IS NOT NULL AND len(string_split(value, ',')) = 8) AS accepted,
       count(*) FILTER (WHERE value IS NULL OR len(string_split(value, ',')) <> 8) AS rejected
FROM (SELECT DISTINCT * FROM truck_feed)
"""
