"""Streams over several files (one micro-batch each), with redelivered copies
across batches and restarts on the same checkpoint.  All messages are made up."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tidewater.plans import documents, fleet
from tidewater.streaming import core, jobs

FEED = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
ONE_FILE = {"availableNow": True}
CHANGES = "change_id bigint, changed_at timestamp, driver_id bigint, name string, location string, certified string"
LINES = "file_name string, line_no bigint, value string"


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    src = [p for p in os.listdir(f"{folder}/_tmp_{name}") if p.endswith(".parquet")][0]
    os.makedirs(f"{folder}/in", exist_ok=True)
    os.link(f"{folder}/_tmp_{name}/{src}", f"{folder}/in/{name}.parquet")
    time.sleep(1.1)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")


def msg(p, o, minute, driver, truck, typ, route="R1", miles="3"):
    ts = dt.datetime(2026, 3, 2, 1, minute, 0)
    et = (ts - dt.timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")
    return (p, o, ts, str(driver), f"{driver},{truck},{typ},-88.1,34.0,{route},{et},{miles}")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_fleet_stream_dedupes_across_batches_and_resumes(spark, scratch):
    weeks = spark.createDataFrame([(1, 1, 10, 100), (2, 1, 5, 50)], "driver_id int, week int, hours int, miles int")
    drivers = spark.createDataFrame([(1, "Ann", 1, "X", "Y", "hours")],
                                    "driver_id int, name string, ssn int, location string, certified string, wage string")
    b0 = [msg(0, 0, 0, 1, 10, "Overspeed"), msg(0, 1, 1, 2, 20, "Hard Braking"), (0, 2, dt.datetime(2026, 3, 2, 1, 2), "1", "bad")]
    b1 = [msg(0, 1, 1, 2, 20, "Hard Braking"), msg(0, 3, 3, 1, 10, "Overspeed", miles="4")]  # offset 1 redelivered
    b2 = [msg(1, 0, 4, 1, 10, "Perfect Driving"), msg(1, 1, 5, 3, 30, "Overspeed")]
    land(spark, scratch, "b0", b0, FEED)
    land(spark, scratch, "b1", b1, FEED)
    work = f"{scratch}/work"
    jobs.fleet_event_stream(spark, stream(spark, scratch, FEED), weeks, drivers, work)
    land(spark, scratch, "b2", b2, FEED)
    out = jobs.fleet_event_stream(spark, stream(spark, scratch, FEED), weeks, drivers, work)
    assert bag(out) == bag(spark.createDataFrame(
        [(1, 10, "Overspeed", "Ann", "X", "Y", 2, 7.0), (2, 20, "Hard Braking", None, None, None, 1, 3.0)],
        out.schema))
    everything = spark.read.parquet(f"{scratch}/in")
    batch = fleet.fleet_violation_details(fleet.accepted_events(everything), weeks, drivers)
    assert {(r.driver_id, r.number_of_events) for r in batch.collect()} == {(1, 2), (2, 1)}
    assert spark.read.parquet(f"{work}/rejects").count() == 1


def test_word_counts_per_batch_and_after_restart(spark, scratch):
    schema = "doc_id long, text string"
    land(spark, scratch, "d0", [(1, "a b a")], schema)
    work = f"{scratch}/work"
    first = jobs.batch_word_counts(spark, stream(spark, scratch, schema), work)
    assert bag(first) == [("a", 2), ("b", 1)]
    land(spark, scratch, "d1", [(2, "a")], schema)
    again = jobs.batch_word_counts(spark, stream(spark, scratch, schema), work)
    per_batch = bag(spark.read.parquet(f"{work}/counts").select("batch_id", "word", "count"))
    assert per_batch == [(0, "a", 2), (0, "b", 1), (1, "a", 1)]
    assert bag(again) == [("a", 3), ("b", 1)]
    whole = documents.word_count(spark.read.parquet(f"{scratch}/in"))
    assert bag(again) == bag(whole)


def test_word_count_stopped_in_the_middle_of_the_feed(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, f"a w{i}") for i in range(6)], "doc_id long, text string")
    docs.repartition(6).write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, purpose: f"{scratch}/work")
    out = bag(jobs.resumable_word_count_job(spark, scratch))
    assert out == [("a", 6)] + [(f"w{i}", 1) for i in range(6)]
    batches = spark.read.parquet(f"{scratch}/work/counts").where("word = 'a'")
    assert batches.count() > 1 and batches.where("batch_id = 0").first()["count"] < 6
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, purpose: f"{scratch}/none/work")
    assert jobs.resumable_word_count_job(spark, f"{scratch}/none").count() == 0


def test_dedupe_latest_and_pairs_over_batches(spark, scratch):
    b0 = [msg(0, 0, 0, 1, 10, "Overspeed"), msg(0, 1, 5, 1, 10, "Hard Braking")]
    b1 = [msg(0, 1, 5, 1, 10, "Hard Braking"), msg(0, 2, 30, 1, 10, "Hard Braking"),
          (1, 0, dt.datetime(2026, 3, 2, 1, 40), None, "x")]
    land(spark, scratch, "b0", b0, FEED)
    land(spark, scratch, "b1", b1, FEED)
    d = jobs.deduplicated_feed(spark, stream(spark, scratch, FEED), f"{scratch}/dedupe")
    assert sorted((r.kafka_partition, r.kafka_offset) for r in d.collect()) == [(0, 0), (0, 1), (0, 2), (1, 0)]
    latest = jobs.latest_per_key(spark, stream(spark, scratch, FEED), f"{scratch}/latest").collect()
    assert [(r.msg_key, r.kafka_offset) for r in latest] == [("1", 2)]
    pairs = jobs.overspeed_braking_pairs(spark, stream(spark, scratch, FEED), f"{scratch}/pairs").collect()
    assert [(r.overspeed_offset, r.braking_offset) for r in pairs] == [(0, 1)]


def test_trending_routes_revise_a_window_for_late_events(spark, scratch):
    b0 = [msg(0, 0, 5, 1, 10, "Overspeed", route="A"), msg(0, 1, 6, 1, 10, "Overspeed", route="B"),
          msg(0, 2, 7, 1, 10, "Overspeed", route="B")]
    late = (0, 3, dt.datetime(2026, 3, 5, 1, 0), "1", "1,10,Overspeed,1,2,A,2026-03-02 01:10:00,1")
    land(spark, scratch, "b0", b0, FEED)
    land(spark, scratch, "b1", [late, msg(0, 4, 8, 1, 10, "Perfect Driving", route="C")], FEED)
    work = f"{scratch}/trend"
    out = jobs.trending_routes(spark, stream(spark, scratch, FEED), work)
    assert [(r.route_name, r.violations, r.rank) for r in out.orderBy("rank").collect()] == \
        [("A", 2, 1), ("B", 2, 2)]
    # The hour closes with the record that comes three days later, and not before.
    assert spark.read.parquet(f"{work}/rankings").where("batch_id = 0").count() == 0
    revisions = spark.read.parquet(f"{work}/rankings").where("batch_id = 1").orderBy("rank").collect()
    assert [(r.route_name, r.rank) for r in revisions] == [("A", 1), ("B", 2)]


def test_trending_hours_are_published_once_and_again_for_late_events(spark, scratch):
    """Made-up events.  One truck's clock is set to 2099, which closes nothing."""
    def event(offset, arrived, happened, route):
        return (0, offset, dt.datetime(2026, 3, 2, *arrived), "1", f"1,10,Overspeed,1,2,{route},{happened},1")

    batches = [
        [event(0, (1, 20), "2026-03-02 01:20:00", "A"), event(1, (1, 21), "2099-01-01 00:00:00", "Z")],
        [event(2, (2, 5), "2026-03-02 02:05:00", "B")],  # within the grace of the first hour
        [event(3, (2, 11), "2026-03-02 02:11:00", "B")],
        [event(4, (2, 50), "2026-03-02 02:50:00", "C")],
        [event(5, (3, 20), "2026-03-02 01:40:00", "C"), event(6, (3, 20), "2026-03-02 03:20:00", "A")],
    ]
    for i, rows in enumerate(batches):
        land(spark, scratch, f"b{i}", rows, FEED)
        out = jobs.trending_routes(spark, stream(spark, scratch, FEED), f"{scratch}/work")  # resumes each time
    published = spark.read.parquet(f"{scratch}/work/rankings").orderBy("batch_id", "window_start", "rank").collect()
    assert [(r.batch_id, r.window_start.hour, r.route_name, r.violations) for r in published] == [
        (2, 1, "A", 1), (4, 1, "A", 1), (4, 1, "C", 1), (4, 2, "B", 2), (4, 2, "C", 1)]
    assert out.count() == 6  # with the open hours


def test_days_of_a_store_are_read_and_merged_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(core, "MERGE", 4)
    schema, store = "time timestamp, n int", f"{scratch}/store"
    for batch in range(11):
        rows = spark.createDataFrame([(dt.datetime(2026, 3, 2), batch), (dt.datetime(2026, 3, 3 + batch), batch)], schema)
        near = core.add_by_day(rows, "time", store, batch)
        first = bag(near)
        assert sorted(n for time, n, _ in first if time.day == 2) == list(range(batch + 1))
        near = core.add_by_day(rows, "time", store, batch)  # a repeated batch replaces its rows
        assert bag(near) == first
    days = core.stored_days(spark, store)
    merged, single = core.day_folders(spark, store, days[0])
    assert len(days) == 12 and len(merged) == 2 and len(single) <= 4
    assert len(near.inputFiles()) <= 2 * (len(merged) + len(single) + 1)  # no file of the other ten days
    assert core.get_days(spark, store, rows.schema).count() == 22


def test_drivers_are_as_they_were_when_a_record_arrived(spark, scratch):
    """Made-up changes: at the same time, with null values, of a new driver, and one entered after its records came."""
    drivers = spark.createDataFrame([(1, "Ann", 1, "X", "Y", "hours")],
                                    "driver_id int, name string, ssn int, location string, certified string, wage string")
    at = lambda minute: dt.datetime(2026, 3, 2, 1, minute)
    changes = [(1, at(5), 1, "Anna", "X", "Y"), (2, at(5), 1, "Anne", None, "N"), (2, at(5), 1, "Anne", None, "N"), (3, at(7), 2, "Bo", "Z", None)]
    work, load = f"{scratch}/work", lambda: spark.createDataFrame(changes, CHANGES)

    def run():
        out = jobs.refreshed_lookup_violations(spark, stream(spark, scratch, FEED), lambda: drivers, load, work)
        return {r.kafka_offset: (r.name, r.location, r.certified) for r in out.collect()}

    land(spark, scratch, "b0", [msg(0, i, m, d, 10, "Overspeed") for i, (m, d) in enumerate([(4, 1), (5, 1), (6, 2), (7, 2), (9, 1)])], FEED)
    first = run()
    assert first == {0: ("Ann", "X", "Y"), 1: ("Anne", None, "N"), 2: (None,) * 3, 3: ("Bo", "Z", None), 4: ("Anne", None, "N")}
    changes.append((4, at(8), 1, "Ann B", "W", "Y"))  # entered now, in force before the last record came
    land(spark, scratch, "b1", [msg(0, 5, 10, 1, 10, "Overspeed"), msg(0, 1, 5, 1, 10, "Overspeed")], FEED)
    assert run() == first | {4: ("Ann B", "W", "Y"), 5: ("Ann B", "W", "Y")}
    assert spark.read.parquet(f"{work}/enriched").where("batch_id = 1").count() == 2  # only what changed


def test_visits_grow_and_join_with_late_lines(spark, scratch):
    """Made-up log lines of one busy and one quiet client."""
    def line(nth, time, path="/", host="10.0.0.1", status=200, size="5"):
        return ("a.log", nth, f'{host} - - [{time} +0000] "GET {path} HTTP/1.1" {status} {size} "-" "x"')

    batches = [
        [line(1, "02/Mar/2026:23:50:00"), line(2, "03/Mar/2026:00:20:00", "/a", status=404, size="-"), line(3, "03/Mar/2026:01:15:00"),
         ("a.log", 4, "no log line"), line(5, "02/Mar/2026:10:00:00", host="::1", size="-")],
        [line(6, "03/Mar/2026:00:45:00", "/a"), line(7, "02/Mar/2026:10:30:01", host="::1")],  # the first joins two visits
    ]
    results = []
    for i, rows in enumerate(batches):
        land(spark, scratch, f"b{i}", rows, LINES)
        out = jobs.visit_sessions(spark, stream(spark, scratch, LINES), f"{scratch}/work")
        results.append({(r.host, r.visit_start.day, r.visit_start.hour, r.visit_end.hour, r.hits, r.pages, r.errors, r.bytes) for r in out.collect()})
    assert results[0] == {("10.0.0.1", 2, 23, 0, 2, 2, 1, 5), ("10.0.0.1", 3, 1, 1, 1, 1, 0, 5), ("::1", 2, 10, 10, 1, 1, 0, None)}
    assert results[1] == {("10.0.0.1", 2, 23, 1, 4, 2, 1, 15), ("::1", 2, 10, 10, 1, 1, 0, None), ("::1", 2, 10, 10, 1, 1, 0, 5)}
    published = spark.read.parquet(f"{scratch}/work/visits").where("batch_id = 1 and host <> '::1'").collect()
    assert [(r.hits, r.pages) for r in published] == [(4, 2)]


def test_web_user_documents_later_message_wins(spark, scratch):
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    u = '{{"results": [{{"login": {{"username": "u1"}}, "email": "{e}", "dob": {{"age": 30}}}}]}}'
    land(spark, scratch, "m0", [(0, 0, dt.datetime(2026, 3, 2, 1), u.format(e="old@x"))], schema)
    land(spark, scratch, "m1", [(0, 1, dt.datetime(2026, 3, 2, 2), u.format(e="new@x")),
                                (0, 2, dt.datetime(2026, 3, 2, 3), "{broken")], schema)
    out = jobs.web_user_documents(spark, stream(spark, scratch, schema), f"{scratch}/users").collect()
    assert [(r.username, r.email, r.age) for r in out] == [("u1", "new@x", 30)]
    q = spark.read.parquet(f"{scratch}/users/quarantine").collect()
    assert [(r.kafka_offset, r.reason) for r in q] == [(2, "invalid_json")]


def test_current_rows_are_merged_bucket_by_bucket(spark, scratch, monkeypatch):
    monkeypatch.setattr(core, "BUCKETS", 3)
    schema, store, want = "name string, at int", f"{scratch}/store", {}
    latest = lambda rows: rows.groupBy("name").agg(F.max("at").alias("at"))
    for batch in range(8):
        rows = [(f"n{i}", 10 * batch + i % 2) for i in range(batch, batch + 4)] + [("n3", 1)]
        for name, at in rows:
            want[name] = max(at, want.get(name, 0))
        df = spark.createDataFrame(rows, schema)
        core.upsert(df, "name", latest, store, batch)
        core.upsert(df, "name", latest, store, batch)  # repeated after a failure
        assert {tuple(r) for r in core.current_rows(spark, store, df.schema, latest).collect()} == set(want.items())
    assert spark.read.parquet(f"{store}/changes/batch_id=7").count() == 5  # a batch writes its own rows only


def test_file_ingestion_takes_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    for name, body in [("plans/feed_a/one.csv", "h\nx,1\n\n"), ("plans/refs/r.csv", "c,d\n"),
                       ("plans/feed_b/two.txt", "no\n")]:
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w") as fh:
            fh.write(body)
    work = f"{scratch}/ingest"
    first = jobs.ingest_text_files(spark, landing, work, "plans/feed_", ".csv")
    assert bag(first) == [("plans/feed_a/one.csv", 1, "h"), ("plans/feed_a/one.csv", 2, "x,1"),
                          ("plans/feed_a/one.csv", 3, "")]
    with open(f"{landing}/plans/feed_b/three.csv", "w") as fh:
        fh.write("y")
    again = jobs.ingest_text_files(spark, landing, work, "plans/feed_", ".csv")
    assert again.count() == 4 and again.where(F.col("file_name") == "plans/feed_b/three.csv").count() == 1


def test_lines_of_a_large_file_are_numbered_over_its_parts(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    lines = [f"{i} " + "x" * (i % 50) for i in range(20_000)]
    with open(f"{scratch}/landing/big.csv", "w") as fh:
        fh.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        out = jobs.ingest_text_files(spark, f"{scratch}/landing", f"{scratch}/work", "", ".csv").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.value) for r in out] == list(enumerate(lines, 1))
    assert spark.read.parquet(f"{scratch}/work/lines").select("part").distinct().count() > 3


def test_first_deliveries_come_however_late(spark, scratch):
    """Made-up records: the second and third file arrive over six hours behind the first, with a redelivery."""
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    t = dt.datetime(2026, 3, 10, 12)
    files = [[(0, 1, t, "a")], [(1, 1, t - dt.timedelta(hours=9), "b"), (0, 1, t, "a")],
             [(1, 2, t - dt.timedelta(days=3), "c"), (1, 1, t - dt.timedelta(hours=9), "b")]]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/late")
        feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/late")
        got = jobs.deduplicated_feed(spark, feed, f"{scratch}/work")  # each call goes on where the last one stopped
    assert sorted(r.value for r in got.collect()) == ["a", "b", "c"]


def test_pairs_survive_wrong_clocks_and_late_events(spark, scratch):
    """Made-up events: one dated 2099 between the halves of a pair, then a pair that comes a week late."""
    def event(offset, typ, time):
        return (0, offset, dt.datetime(2026, 3, 20), "1", f"1,10,{typ},1,2,R,{time},1")

    land(spark, scratch, "b0", [event(0, "Overspeed", "2026-03-19 23:58:00")], FEED)
    land(spark, scratch, "b1", [event(1, "Overspeed", "2099-01-01 00:00:00")], FEED)
    land(spark, scratch, "b2", [event(2, "Hard Braking", "2026-03-20 00:08:00"),
                                event(3, "Hard Braking", "2026-03-20 00:08:01"),
                                event(4, "Hard Braking", "2026-03-12 10:05:00")], FEED)
    land(spark, scratch, "b3", [event(5, "Overspeed", "2026-03-12 10:00:00")], FEED)
    pairs = jobs.overspeed_braking_pairs(spark, stream(spark, scratch, FEED), f"{scratch}/work")
    assert sorted((r.overspeed_offset, r.braking_offset) for r in pairs.collect()) == [(0, 2), (5, 4)]


def test_empty_feeds_give_empty_tables(spark, scratch):
    os.makedirs(f"{scratch}/in")
    weeks = spark.createDataFrame([], "driver_id int, week int, hours int, miles int")
    drivers = spark.createDataFrame([], "driver_id int, name string, ssn int, location string, certified string, wage string")
    changes = spark.createDataFrame([], CHANGES)
    feed = stream(spark, scratch, FEED)
    results = [
        jobs.fleet_event_stream(spark, feed, weeks, drivers, f"{scratch}/fleet"),
        jobs.refreshed_lookup_violations(spark, feed, lambda: drivers, lambda: changes, f"{scratch}/refreshed"),
        jobs.deduplicated_feed(spark, feed, f"{scratch}/unique"),
        jobs.latest_per_key(spark, feed, f"{scratch}/latest"),
        jobs.trending_routes(spark, feed, f"{scratch}/trending"),
        jobs.overspeed_braking_pairs(spark, feed, f"{scratch}/pairs"),
        jobs.batch_word_counts(spark, feed, f"{scratch}/words", text_col="value"),
        jobs.web_user_documents(spark, feed, f"{scratch}/users"),
        jobs.ingest_text_files(spark, f"{scratch}/in", f"{scratch}/lines", "", ".csv"),
        jobs.visit_sessions(spark, stream(spark, scratch, LINES), f"{scratch}/visits"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_timed_stream_keeps_running_and_reloads_its_lookup(spark, scratch):
    """Made-up drivers: the second one joins the master between two batches."""
    schema = "driver_id int, name string, ssn int, location string, certified string, wage string"
    master = [(1, "Ann", 1, "X", "Y", "hours")]
    land(spark, scratch, "b0", [msg(0, 0, 0, 1, 10, "Overspeed"), msg(0, 1, 1, 2, 20, "Overspeed")], FEED)
    query = jobs.refreshed_lookup_violations(
        spark, stream(spark, scratch, FEED), lambda: spark.createDataFrame(master, schema),
        lambda: spark.createDataFrame([], CHANGES), f"{scratch}/work",
        trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        master.append((2, "Bo", 2, "X", "N", "miles"))
        land(spark, scratch, "b1", [msg(0, 2, 2, 2, 20, "Overspeed")], FEED)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    out = spark.read.parquet(f"{scratch}/work/enriched").orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.name, r.batch_id) for r in out] == [(0, "Ann", 0), (1, None, 0), (2, "Bo", 1)]
