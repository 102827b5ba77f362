"""Driver review, follower graph, lookups, market trend and page flow on small rows with a known result."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.plans import driver_review, fleet, follower_graph, lookups, quotes, transactions
from tidewater.plans.social import follow_edges
from tidewater.sources.tables import Tables

from .conftest import data


def exact_influence(edges, damping=0.85):
    """Scores from one system of linear equations over all users."""
    users = sorted({u for e in edges for u in e})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[at[b], at[a]] = 1
    following = moves.sum(axis=0)
    moves = np.where(following > 0, moves / np.maximum(following, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("edges", [
    [(1, 2), (3, 2), (2, 1)],
    [(1, 2), (2, 3), (3, 1), (4, 1)],                       # a ring of three never settles by itself
    [(1, 2), (2, 3), (3, 4), (4, 5), (6, 7), (7, 6)],       # a chain that ends, beside a pair
    [(i, 0) for i in range(1, 40)] + [(0, 1), (50, 51)],
])
def test_influence_solves_its_equation(spark, edges):
    got = {r.user_id: r.score for r in follower_graph.follow_influence(spark.createDataFrame(edges, "follower long, followee long")).collect()}
    want = exact_influence(edges)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[u] == pytest.approx(want[u], rel=5e-4) for u in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_on_tables(spark, folder):
    edges = [tuple(r) for r in follow_edges(Tables(spark, data(folder)).events).collect()]
    want = exact_influence(edges)
    got = {r.user_id: r.score for r in follower_graph.follow_influence_job(spark, data(folder)).collect()}
    assert got.keys() == want.keys() and all(got[u] == pytest.approx(want[u], rel=5e-4) for u in want)


def test_graph_without_edges(spark):
    none = spark.createDataFrame([], "follower long, followee long")
    assert follower_graph.follow_influence(none).collect() == []
    assert follower_graph.follow_suggestions(none).collect() == []


def test_suggestions(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (3, 5)], "follower long, followee long")
    assert sorted(tuple(r) for r in follower_graph.follow_suggestions(edges).collect()) == [(1, 1, 4, 2), (1, 2, 5, 1), (2, 1, 5, 1)]
    assert sorted(tuple(r) for r in follower_graph.follow_suggestions(edges, 1).collect()) == [(1, 1, 4, 2), (2, 1, 5, 1)]


def fitted_expectation(spark, folder, penalty=0.001):
    """Expected violations per driver from Newton's method over every single event."""
    t = Tables(spark, data(folder))
    certified = {r.driver_id: r.certified for r in t.truck_drivers.collect()}
    events = [e for e in fleet.accepted_events(t.truck_feed).collect() if e.driver_id is not None and e.event_time]
    keys = [[("r", e.route_name), ("h", e.event_time.hour), ("c", certified.get(e.driver_id))] for e in events]
    at = {k: i + 1 for i, k in enumerate(dict.fromkeys(k for row in keys for k in row))}
    x = np.zeros((len(events), len(at) + 1))
    x[:, 0] = 1
    for i, row in enumerate(keys):
        x[i, [at[k] for k in row]] = 1
    y = np.array([e.event_type != fleet.NORMAL_EVENT for e in events], float)
    w, ridge = np.zeros(x.shape[1]), 2 * penalty * np.eye(x.shape[1])
    ridge[0, 0] = 0
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    p, out = 1 / (1 + np.exp(-x @ w)), {}
    for e, v, chance in zip(events, y, p):
        n, m, s = out.get(e.driver_id, (0, 0, 0.0))
        out[e.driver_id] = (n + 1, m + int(v), s + chance)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_violations(spark, folder):
    want = fitted_expectation(spark, folder)
    got = {r.driver_id: (r.events, r.violations, r.expected) for r in driver_review.driver_expected_violations_job(spark, data(folder)).collect()}
    assert got.keys() == want.keys()
    for d, (n, m, s) in want.items():
        assert got[d][:2] == (n, m) and got[d][2] == pytest.approx(s, rel=5e-4)
    assert sum(g[2] for g in got.values()) == pytest.approx(sum(g[1] for g in got.values()), rel=1e-6)


def feed(spark, kinds):
    """Messages made up for the test, one driver each, with an empty route among them."""
    rows = [(0, i, dt.datetime(2026, 3, 2), str(i), f"{i % 2},7,{k},1.0,2.0,{'' if i else 'R'},2026-03-02 0{i}:00:00,5") for i, k in enumerate(kinds)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string")


@pytest.mark.parametrize("kind,share", [("Overspeed", 1), (fleet.NORMAL_EVENT, 0)])
def test_expected_violations_when_all_or_none_are(spark, kind, share):
    drivers = spark.createDataFrame([(0, "")], "driver_id int, certified string")
    got = driver_review.expected_violations(feed(spark, [kind] * 3), drivers).collect()
    assert sorted((r.driver_id, r.events, r.violations, r.expected) for r in got) == [(0, 2, 2 * share, 2.0 * share), (1, 1, share, 1.0 * share)]
    assert driver_review.expected_violations(feed(spark, [kind]).limit(0), drivers).collect() == []


def test_lookups_keep_text(spark, scratch):
    with open(f"{scratch}/s.xml", "w") as f:
        f.write("<all><httpstatus><cd>007</cd><category> A &amp; B </category><description>&lt;'x\\</description></httpstatus></all>")
    with open(f"{scratch}/c.json", "w") as f:
        f.write("{city: 'O\\'Rka {1}', country: 'a\\\\b'}\n\n{\"city\": \"Zoë\"}\n")
    got = lookups.web_lookups(lookups.read_statuses(spark, f"{scratch}/s.xml"), lookups.read_cities(spark, f"{scratch}/c.json"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("city", "O'Rka {1}", "a\\b", None), ("city", "Zoë", None, None), ("http_status", "007", "<'x\\", " A & B ")]


@pytest.mark.parametrize("line", ["{city: 'Orka'", "{city: 'Orka'} {city: 'Hael'}", "city", "{city: 'Orka'} x", "{city 'Orka'}", "[1]"])
def test_damaged_city_line_stops_the_load(spark, scratch, line):
    with open(f"{scratch}/c.json", "w") as f:
        f.write("{city: 'Hael'}\n" + line + "\n")
    with pytest.raises(Exception):
        lookups.read_cities(spark, f"{scratch}/c.json").collect()


def test_market_trend(spark):
    mon, tue, wed = (dt.date(2026, 1, d) for d in (5, 6, 7))
    rows = [(0, 1, mon, 9.0), (1, 1, mon, 10.0), (1, 1, wed, 14.0), (0, 2, tue, 20.0), (0, None, tue, 1.0), (0, 3, mon, None), (0, 3, None, 4.0)]
    got = quotes.market_trend(spark.createDataFrame(rows, "load_no int, id long, quote_date date, value double")).orderBy("day")
    assert [tuple(r) for r in got.collect()] == [(mon, 1, 10.0, 0, 0), (tue, 2, 15.0, 0, 0), (wed, 2, 17.0, 1, 0)]


def test_subtotals_of_no_sales(spark):
    none = spark.createDataFrame([], "file_name string, line_no long, value string")
    assert transactions.sales_subtotals(none).collect() == []


def test_suggestions_counted_in_many_buckets(spark, monkeypatch):
    edges = {(a, b) for a in range(40) for b in range(40) if a != b and (a * 7 + b * 11) % 13 < 3}
    follows = {a: {b for x, b in edges if x == a} for a in range(40)}
    want = set()
    for user, mine in follows.items():
        common = {c: sum(c in follows[via] for via in mine) for c in range(40) if c != user and c not in mine}
        best = sorted((-n, c) for c, n in common.items() if n)[:5]
        want |= {(user, rank, c, -n) for rank, (n, c) in enumerate(best, 1)}
    monkeypatch.setattr(follower_graph, "PATHS", 200)
    got = follower_graph.follow_suggestions(spark.createDataFrame(sorted(edges), "follower bigint, followee bigint"))
    # Dealing by bucket is all that the counts need: no task gathers the paths of others again.
    tasks = got.select("user_id", F.spark_partition_id().alias("task")).distinct()
    assert {tuple(r) for r in got.collect()} == want and want
    assert tasks.select("task").distinct().count() > 8
