"""Edge cases of the business jobs on small rows built in the tests (all values made up)."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import fleet, quotes

FEED = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
TS = dt.datetime(2026, 3, 2, 0, 0, 5)


def feed(spark, values):
    return spark.createDataFrame([(0, i, TS, "1", v) for i, v in enumerate(values)], FEED)


def test_fleet_parsing_quarantines_and_types(spark):
    # Made-up truck messages: a good one with a trailing CR, a 9-field route, a
    # truncated line, an empty and a null value, and a good message sent twice.
    f = feed(spark, [
        "1,2,Overspeed,-88.1,34.0,R1,2026-03-02 00:00:01,3\r",
        "1,2,Overspeed,-88.1,34.0,R1, East,2026-03-02 00:00:01,3",
        "1,2,Overspeed,-88.1",
        "",
        None,
    ]).unionByName(feed(spark, ["1,2,Overspeed,-88.1,34.0,R1,2026-03-02 00:00:01,4"])
                   .withColumn("kafka_offset", F.lit(9).cast("bigint")))
    f = f.unionByName(f.where("kafka_offset = 9"))
    acc = fleet.accepted_events(f).orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.miles) for r in acc] == [(0, 3.0), (9, 4.0)]
    rej = {r.kafka_offset: (r.field_count, r.reason) for r in fleet.feed_rejects(f).collect()}
    assert rej == {1: (9, "wrong_field_count"), 2: (4, "wrong_field_count"), 3: (1, "wrong_field_count"),
                   4: (None, "null_value")}


def test_violation_details_worked_case(spark):
    f = feed(spark, [
        "7,70,Overspeed,1,2,R,2026-03-02 00:00:01,3",
        "7,70,Overspeed,1,2,R,2026-03-02 00:00:02,4",
        "7,70,Perfect Driving,1,2,R,2026-03-02 00:00:03,5",
        "8,80,Overspeed,1,2,R,2026-03-02 00:00:04,1",   # driver without a timesheet
        "9,90,Lane Departure,1,2,R,2026-03-02 00:00:05,",  # timesheet but no master row
    ])
    weeks = spark.createDataFrame([(7, 1, 10, 100), (9, 1, None, 50)], "driver_id int, week int, hours int, miles int")
    drivers = spark.createDataFrame([(7, "Ann", 1, "Here", "Y", "hours"), (7, "Ann", 1, "Here", "Y", "hours")],
                                    "driver_id int, name string, ssn int, location string, certified string, wage string")
    out = {r.driver_id: r for r in fleet.fleet_violation_details(fleet.accepted_events(f), weeks, drivers).collect()}
    assert set(out) == {7, 9}
    r7 = out[7]
    assert (r7.name, r7.number_of_events, r7.current_miles, r7.avg_driven, r7.total_hours) == ("Ann", 2, 7, 3, 10)
    r9 = out[9]
    assert (r9.name, r9.current_miles, r9.avg_driven, r9.total_hours, r9.total_miles) == (None, None, None, None, 50)


def test_driver_pay_worked_case(spark):
    weeks = spark.createDataFrame([(d, 1, 40, 1001) for d in (1, 2, 3, 4)], "driver_id int, week int, hours int, miles int")
    drivers = spark.createDataFrame([(1, "Y"), (2, "N"), (3, None), (4, "y")], "driver_id int, certified string") \
        .withColumn("name", F.lit("n")).withColumn("wage", F.lit(None).cast("string"))
    pay = {r.driver_id: r.pay for r in fleet.fleet_driver_pay(weeks, drivers).collect()}
    assert pay == {1: 1000.0, 2: 500.5, 3: 500.5, 4: 500.5}


def test_route_review_and_violation_mix_worked_case(spark):
    events = spark.createDataFrame([
        (1, "Perfect Driving", "A"), (1, "Overspeed", "A"), (1, "Overspeed", "B"), (1, "Lane Departure", "B"),
        (1, "Perfect Driving", "C"), (1, None, None), (2, "Perfect Driving", None), (None, "Overspeed", "A"),
    ], "driver_id int, event_type string, route_name string")
    r = {x.driver_id: x for x in fleet.driver_route_review(events).collect()}
    assert set(r) == {1, 2}
    one = r[1]
    assert (one.normal_routes, one.violation_routes) == (["A", "C"], ["A", "B"])
    assert (one.all_routes, one.mixed_routes, one.violation_only_routes) == (["A", "B", "C"], ["A"], ["B"])
    assert one.repeat_violation_routes == ["B"]
    assert one.review_order == ["B", "A", "C"]
    assert (one.route_list, one.n_routes) == ("A|B|C", 3)
    assert (r[2].all_routes, r[2].route_list, r[2].n_routes) == ([], "", 0)
    m = {x.driver_id: x for x in fleet.driver_violation_mix(events).collect()}
    assert m[1].violation_counts == {"Overspeed": 2, "Lane Departure": 1}
    assert m[1].review_counts == {"Overspeed": 2, "Lane Departure": 1, "all violations": 3}
    assert (m[1].focus_events, m[1].total) == (2, 6)
    assert (m[2].violation_counts, m[2].review_counts, m[2].focus_events) == ({}, {"all violations": 0}, 0)


def test_hot_key_spread_salts_only_hot_keys(spark):
    rows = [(0, i, TS, "hot", "v") for i in range(200)] + [(1, i, TS, f"k{i}", "v") for i in range(150)] \
        + [(2, 1, TS, None, "v")]
    f = spark.createDataFrame(rows, FEED)
    out = {(r.msg_key, r.bucket): (r.salted_key, r.hot, r.records) for r in fleet.hot_key_spread(f, 8).collect()}
    assert {k: v for k, v in out.items() if k[0] == "hot"} == {("hot", b): (f"hot#{b}", True, 25) for b in range(8)}
    assert out[("k3", 0)] == ("k3#0", False, 1)
    assert out[(None, 0)] == (None, False, 1)


def test_tall_quotes_hold_every_load(spark):
    day = dt.date(2026, 1, 5)
    loads = spark.createDataFrame([(7, k, day, 10.0 + k) for k in range(6)] + [(7, 5, day, 1.0), (8, 40, day, None), (None, 4, day, 2.0)],
                                  "id long, load_no int, quote_date date, value double")
    got = sorted((r.id, r.load_no, r.value) for r in quotes.tall_by_load(loads).collect())
    assert got == [(7, k, 10.0 + k) for k in range(6)]
