"""Stores sorted by key: what reads return and which files they open."""

from tidewater.sources import key_ranges

SCHEMA = "k string, n int, tags map<string,int>"


def names(rows):
    return sorted((r.k, r.n) for r in rows.collect())


def opened(rows):
    return len(rows.inputFiles())


def test_reads_open_only_files_that_can_match(spark, scratch):
    rows = [(f"{a}{b}", i, {"x": i}) for i, (a, b) in enumerate((a, b) for a in "abcdefgh" for b in "0123456789")]
    rows += [(None, -1, None), ("", -2, None), ("é1", -3, None), ("c5", -4, None), ("c5", -4, None)]
    store = f"{scratch}/store"
    key_ranges.add_load(spark.createDataFrame(rows[::2], SCHEMA), "k", store, 0, files=8)
    key_ranges.add_load(spark.createDataFrame(rows[1::2], SCHEMA), "k", store, 1, files=8)
    key_ranges.add_load(spark.createDataFrame(rows[1::2], SCHEMA), "k", store, 1, files=8)  # an attempt repeated
    files = key_ranges.file_ranges(spark, store).count()

    def expect(found, keep, most):
        assert names(found) == sorted((k, n) for k, n, _ in rows if k is not None and keep(k))
        assert opened(found) <= most

    expect(key_ranges.read_range(spark, store, "k", "c3", "c7"), lambda k: "c3" <= k < "c7", 4)
    expect(key_ranges.read_range(spark, store, "k", stop="a2"), lambda k: k < "a2", 4)
    expect(key_ranges.read_range(spark, store, "k"), lambda k: True, files)
    expect(key_ranges.read_prefix(spark, store, "k", "c"), lambda k: k[:1] == "c", 6)
    expect(key_ranges.read_prefix(spark, store, "k", "é"), lambda k: k[:1] == "é", 2)
    expect(key_ranges.read_prefix(spark, store, "k", ""), lambda k: True, files)
    expect(key_ranges.read_keys(spark, store, "k", ["a0", "h9", "none"]), lambda k: k in ("a0", "h9"), 6)
    assert key_ranges.read_range(spark, store, "k", "zz", columns=["n"]).columns == ["n"]
    assert names(key_ranges.read_range(spark, store, "k", "x", "y")) == []
    assert names(key_ranges.read_keys(spark, store, "k", [])) == []

    key_ranges.merge_loads(spark, store, "k", f"{scratch}/merged", files=8)
    expect(key_ranges.read_range(spark, f"{scratch}/merged", "k", "c3", "c7"), lambda k: "c3" <= k < "c7", 3)
    merged = key_ranges.file_ranges(spark, f"{scratch}/merged")
    assert merged.groupBy().sum("n_rows").first()[0] == len(rows)  # rows without a key are kept


def test_hot_key_is_spread_and_empty_loads_are_read(spark, scratch):
    store = f"{scratch}/store"
    key_ranges.add_load(spark.createDataFrame([], "k bigint, n bigint"), "k", store, 0)
    assert key_ranges.read_range(spark, store, "k", 1, 9).collect() == []
    key_ranges.add_load(spark.range(4000).selectExpr("7L as k", "id as n"), "k", store, 1, files=4)
    sizes = [r.n_rows for r in key_ranges.file_ranges(spark, store).where("n_rows > 0").collect()]
    assert len(sizes) == 4 and max(sizes) < 2000
    assert key_ranges.read_keys(spark, store, "k", [7]).count() == 4000
