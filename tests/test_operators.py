"""Worked examples and edge cases of the operators and column functions, on rows the tests build."""

import datetime as dt
import pathlib
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators import changelog, scd
from tidewater.operators.joins import bounded_broadcast, cogroup_by_key, split_by_keys, subtract_rows
from tidewater.plans import documents, quotes, retail, social, transactions


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_split_keeps_or_drops_trailing_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (None,)], "v string")
    out = df.select(F.size(C.split_fields("v", ",")).alias("k"),
                    F.size(C.split_fields("v", ",", keep_trailing=False)).alias("d")).collect()
    assert (out[0].k, out[0].d) == (4, 2)
    assert out[1].k == 1
    assert out[2].k is None


def test_strict_number_parsing(spark):
    df = spark.createDataFrame([(" 12\r",), ("12.5",), ("",), ("x",), ("99999999999",), (None,)], "v string")
    got = [(r.i, r.d) for r in df.select(C.parse_int("v").alias("i"), C.parse_double("v").alias("d")).collect()]
    assert got == [(12, 12.0), (None, 12.5), (None, None), (None, None), (None, 99999999999.0), (None, None)]


def test_special_characters_become_spaces(spark):
    df = spark.createDataFrame([("A&B/7-x",), ("a\\b",), (None,)], "v string")
    got = [r[0] for r in df.select(C.replace_special_chars("v")).collect()]
    assert got == ["A B  -x", "a\\b", None]


def test_url_protocol(spark):
    df = spark.createDataFrame([("HTTPS://a",), ("http://a",), ("www.a",), (None,), ("",)], "v string")
    got = [r[0] for r in df.select(C.url_protocol("v")).collect()]
    assert got == ["https", "http", "noprotocol", "noprotocol", "noprotocol"]


def test_mask_positions_keeps_length(spark):
    df = spark.createDataFrame([("(412)-567-0123",), ("abc",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(C.mask_positions("v", 0, 4)).collect()]
    assert got == ["****)-567-0123", "***", "", None]


def test_trim_upper_strips_control_characters(spark):
    df = spark.createDataFrame([("\t pilot \r",), (None,)], "v string")
    assert [r[0] for r in df.select(C.trim_upper("v")).collect()] == ["PILOT", None]


def test_progressive_tax_examples(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("300000.00", "300000.05", "350000.00", "450000.00", "600000.00")],
                               "total decimal(38,2)")
    tax = C.progressive_tax(F.col("total"), [(F.lit(r), F.lit(lo), None if hi is None else F.lit(hi))
                                             for r, lo, hi in retail.LEVY_BRACKETS])
    got = [r[0] for r in df.select(tax.cast("decimal(38,3)")).collect()]
    assert got == [Decimal("0.000"), Decimal("0.005"), Decimal("5000.000"), Decimal("20000.000"), Decimal("60000.000")]


def test_scd1_worked_case_idempotent_and_null_keys(spark):
    s = "id bigint, value int"
    history = spark.createDataFrame([(1, 10), (2, 20), (None, 5)], s)
    inc = spark.createDataFrame([(2, 21), (2, 22), (3, 30), (None, 6)], s)
    once = scd.scd1_merge(history, inc, "id")
    assert rows(once) == sorted(
        [(1, 10), (2, 21), (2, 22), (3, 30), (None, 5), (None, 6)], key=str)
    twice = scd.scd1_merge(once, inc, "id")
    assert rows(twice) == sorted(
        [(1, 10), (2, 21), (2, 22), (3, 30), (None, 5), (None, 6), (None, 6)], key=str)
    empty = spark.createDataFrame([], s)
    assert rows(scd.scd1_merge(history.where("id is not null"), empty, "id")) == [(1, 10), (2, 20)]
    assert rows(scd.scd1_merge(empty, inc.where("id is not null"), "id")) == [(2, 21), (2, 22), (3, 30)]


def test_scd2_worked_case(spark):
    history = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), 10.0), (1, 2, dt.date(2024, 1, 2), 11.0)],
                                    "id bigint, ver int, quote_date date, value double")
    inc = spark.createDataFrame([(1, dt.date(2024, 1, 5), 13.0), (1, dt.date(2024, 1, 4), 11.0),
                                 (2, dt.date(2024, 1, 4), 20.0)], "id bigint, quote_date date, value double")
    order = [F.asc_nulls_first("quote_date"), F.asc_nulls_first("value")]
    out = scd.scd2_merge(history, inc, "id", order)
    got = {(r.id, r.ver, r.value) for r in out.collect()}
    assert got == {(1, 1, 10.0), (1, 2, 11.0), (1, 3, 11.0), (1, 4, 13.0), (2, 1, 20.0)}


def test_scd2_merge_onto_a_set_history_matches_the_distinct_union(spark):
    # Null ids restart at 1 in each increment, so the null-key rows are the only ones
    # that can repeat a history row; repeated increment rows still get versions of their own.
    schema = "id bigint, quote_date date, value double"
    first = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0), (None, dt.date(2024, 1, 1), 5.0),
                                   (None, dt.date(2024, 1, 2), None)], schema)
    inc = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0), (1, dt.date(2024, 1, 1), 10.0),
                                 (None, dt.date(2024, 1, 1), 5.0), (None, dt.date(2024, 1, 3), 7.0),
                                 (None, dt.date(2024, 1, 2), None), (3, None, None)], schema)
    order = [F.asc_nulls_first("quote_date"), F.asc_nulls_first("value")]
    history = scd.scd2_first_load(first, "id", order)
    plain = scd.scd2_merge(history, inc, "id", order)
    as_set = scd.scd2_merge(history, inc, "id", order, history_is_set=True)
    assert rows(as_set) == rows(plain)
    assert as_set.count() == as_set.distinct().count()


def test_replay_resumes_after_the_last_written_load(spark, scratch):
    base = [(0, 1, "X", "A", dt.date(2024, 1, 1), 1.0), (1, 1, "X", "A", dt.date(2024, 1, 2), 2.0),
            (1, None, "X", "B", dt.date(2024, 1, 2), 3.0), (2, 2, "X", "C", dt.date(2024, 1, 3), 4.0)]
    schema = "load_no int, id bigint, exchang string, company string, quote_date date, value double"
    loads = spark.createDataFrame(base, schema)
    state_dir = f"{scratch}/state"
    quotes.scd2_replay(spark, loads.where("load_no <= 1"), state_dir)
    resumed = quotes.scd2_replay(spark, loads, state_dir)
    fresh = quotes.scd2_versions_direct(loads)
    assert rows(resumed) == rows(fresh)
    assert quotes.scd2_replay(spark, loads.where("load_no > 9"), f"{scratch}/none").count() == 0
    stored = {p.name.split("_")[1]: spark.read.parquet(str(p)).count() for p in pathlib.Path(state_dir).iterdir()}
    assert stored == {"0": 1, "1": 2, "2": 1}  # each folder holds only what its load added
    direct1 = scd.scd1_latest_load(loads, "id", "load_no").drop("load_no")
    assert rows(quotes.scd1_replay(spark, loads, f"{scratch}/s1")) == rows(direct1)


def test_subtract_rows_keeps_repeats_and_matches_nulls(spark):
    s = "a int, b string"
    left = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y"), (3, "y")], s)
    right = spark.createDataFrame([(1, None), (3, "z")], s)
    assert rows(subtract_rows(left, right)) == [(2, "x"), (3, "y"), (3, "y")]


def test_cogroup_gives_empty_arrays_for_missing_sides(spark):
    a = spark.createDataFrame([(1, "c2"), (1, "c1"), (1, "c1"), (2, None)], "k bigint, c string")
    b = spark.createDataFrame([(1, 20), (3, 10), (3, 5)], "k bigint, o bigint")
    got = {r.k: (r.c, r.o) for r in cogroup_by_key(a, b, "k", "c", "o").collect()}
    assert got == {1: (["c1", "c2"], [20]), 2: ([], []), 3: ([], [5, 10])}


def test_bounded_broadcast_only_under_the_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in str(bounded_broadcast(small, 10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(bounded_broadcast(big, 10)._jdf.queryExecution().logical()).lower()


def test_change_log_deletes(spark):
    s = "row_key string, qualifier string, version bigint, op string, value string"
    changes = spark.createDataFrame([
        ("r1", "q", 5, "put", "a"), ("r1", "q", 7, "delete_row", None),   # row delete covers version 5
        ("r1", "q", 9, "put", "b"),                                        # newer put survives
        ("r2", "q", 3, "delete_column", None), ("r2", "q", 4, "put", "c"), # older column delete
        ("r2", "p", 2, "put", "d"), ("r2", "p", 2, "put", "d"),            # identical puts are one
        ("r2", "p", 2, "delete_column", None),                            # equal version deletes
    ], s)
    assert rows(changelog.surviving_puts(changes)) == [("r1", "q", 9, "b"), ("r2", "q", 4, "c")]
    assert rows(changelog.snapshot(changes, as_of=6)) == [("r1", "q", 5, "a"), ("r2", "q", 4, "c")]
    v = changelog.versions(spark.createDataFrame([("r", "q", i, "put", str(i)) for i in range(1, 6)], s))
    assert [(r.recency, r.version, r.previous_value) for r in v.orderBy("recency").collect()] == \
        [(1, 5, "4"), (2, 4, "3"), (3, 3, "2")]


def test_follow_relations_and_timelines_against_brute_force(spark):
    ev = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 0, 0, i), u, t, 0.0, f'{{"k": {k}}}')
        for i, (u, k, t) in enumerate([(1, 2, "a"), (2, 1, "b"), (1, 3, "c"), (3, 3, "d"), (2, 3, "e"),
                                       (4, 1, "f"), (1, 2, "g")])
    ], "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string")
    ev = ev.withColumn("event_id", F.monotonically_increasing_id())
    edges = social.follow_edges(ev)
    rel = {r.user_id: (r.following, r.followers, r.mutual) for r in social.follow_relations(edges).collect()}
    assert rel == {1: (2, 2, 1), 2: (2, 1, 1), 3: (0, 2, 0), 4: (1, 0, 0)}
    posts = social.posts_from_events(ev)
    got = rows(social.build_timelines(edges, posts, n=2))
    allpairs = edges.join(posts, edges.followee == posts.author).select(
        F.col("follower").alias("user_id"), "post_id", "author", "ts", "text")
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("post_id"), F.desc("text"))
    brute = allpairs.withColumn("rank", F.row_number().over(w)).where("rank <= 2") \
        .select("user_id", "rank", "post_id", "author", "ts", "text")
    assert got == rows(brute)


def test_sample_rows_exact_repeatable_and_from_population(spark):
    pop = spark.range(1000).withColumnRenamed("id", "x")
    a = [r.x for r in transactions.sample_rows(pop, 20, 30).collect()]
    b = [r.x for r in transactions.sample_rows(pop, 20, 30).collect()]
    assert len(a) == 20 and sorted(a) == sorted(b) and all(0 <= x < 1000 for x in a)
    split = [r.x for r in transactions.sample_rows(pop.repartition(13), 20, 30).collect()]
    assert sorted(split) == sorted(a)
    tiny = spark.range(2).withColumnRenamed("id", "x")
    c = [r.x for r in transactions.sample_rows(tiny, 7, 1).collect()]
    assert len(c) == 7 and set(c) <= {0, 1}


def test_word_tokens_follow_single_space_rules(spark):
    # Lines made up for the test: empty, only spaces, double spaces, trailing space.
    docs = spark.createDataFrame([(1, "a  b \n\n   \nA a")], "doc_id long, text string")
    got = dict(rows(documents.word_count(docs)))
    assert got == {"a": 2, "": 2, "b": 1, "A": 1}


def test_longest_token_first_wins_and_long_lines(spark):
    docs = spark.createDataFrame([(1, "ab  cd x"), (2, "   "), (3, "xyz\nabcdef")], "doc_id long, text string")
    assert rows(documents.longest_token(docs)) == [(1, "ab", 0, 2), (3, "xyz\nabcdef", 0, 10)]
    assert rows(documents.long_lines(docs, width=3)) == [(1, 1, 8, 8), (3, 2, 6, 6)]


def test_user_functions(spark):
    import pandas as pd

    from tidewater.functions import udf
    udf.register_sql_function(spark, "tw_trim_upper", "s STRING", "STRING",
                              "upper(regexp_replace(s, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', ''))")
    assert spark.sql("SELECT tw_trim_upper(' \\tpilot ') AS v").first().v == "PILOT"
    double_it = udf.pandas_column(lambda s: s * 2, "double")
    df = spark.createDataFrame([("a", 3.0), ("a", 1.5), ("b", 2.0), ("b", None)], "k string, v double")
    assert sorted(r[0] for r in df.select(double_it("v")).collect() if r[0] is not None) == [3.0, 4.0, 6.0]

    def smallest(s: pd.Series) -> float:
        return s.min()

    assert rows(udf.reduce_by_key(df, "k", "v", smallest)) == [("a", 1.5), ("b", 2.0)]

    def words(text):
        for i, w in enumerate((text or "").split(" ")):
            yield w, i

    out = udf.rows_per_input(spark.createDataFrame([(1, "x y"), (2, None)], "id int, t string"),
                             words, "word string, pos int", ["t"])
    assert rows(out.select("id", "word", "pos")) == [(1, "x", 0), (1, "y", 1), (2, "", 0)]


def test_split_by_keys_misses_no_key_and_keeps_all_rows(spark):
    df = spark.createDataFrame([(i % 5000, f"r{i}") for i in range(6000)] + [(None, "none")], "id long, name string")
    keys = spark.range(0, 5000, 50).select(F.col("id"))
    for most_bits in (1 << 27, 64):  # few marks let more rows through, never fewer
        likely, others = split_by_keys(df, keys, "id", most_bits)
        likely, others = likely.collect(), others.collect()
        assert sorted(r.name for r in likely + others) == sorted(r.name for r in df.collect())
        assert not [r for r in others if r.id is not None and r.id % 50 == 0]
        assert others or most_bits == 64
    likely, others = split_by_keys(df, keys.where("id < 0"), "id")
    assert likely.count() == 0 and others.count() == 6001
