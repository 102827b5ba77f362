"""Stock-quote history jobs: type 1 and type 2 dimensions, snapshots, versions, reshaping.

The input holds the initial history (load 0) and later increments (loads
1, 2, ...) of (id, exchang, company, quote_date, value) rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import scd
from tidewater.operators.aggregates import largest_key_share, newest_with_previous
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources import key_ranges
from tidewater.sources.tables import Tables

QUOTE_COLUMNS = ["id", "exchang", "company", "quote_date", "value"]
# Version order within an id: oldest quote first, then value, company, exchange (nulls first).
VERSION_KEYS = ["quote_date", "value", "company", "exchang"]


def version_order() -> list:
    return [F.asc_nulls_first(c) for c in VERSION_KEYS]


def load_rows(loads: DataFrame, load_no: int) -> DataFrame:
    return loads.where(F.col("load_no") == load_no).select(*QUOTE_COLUMNS)


def scd1_merge(loads: DataFrame, history_load: int = 0, increment_load: int = 1) -> DataFrame:
    return scd.scd1_merge(load_rows(loads, history_load), load_rows(loads, increment_load), "id")


def scd2_merge(loads: DataFrame, history_load: int = 0, increment_load: int = 1) -> DataFrame:
    history = scd.scd2_first_load(load_rows(loads, history_load), "id", version_order())
    out = scd.scd2_merge(history, load_rows(loads, increment_load), "id", version_order())
    return out.select("id", "ver", "exchang", "company", "quote_date", "value")


def scd1_replay(spark: SparkSession, loads: DataFrame, state_dir: str) -> DataFrame:
    """Type 1 state after applying every load in order, stored load by load.

    A load is stored as it comes; which rows it replaces is settled when the
    state is read, so no load rewrites earlier ones.
    """
    stored = scd.replay_loads(spark, loads.select("load_no", *QUOTE_COLUMNS), "load_no", state_dir,
                              lambda state, rows, n_rows: rows)
    return scd.scd1_latest_load(stored, "id", "load_no").select(*QUOTE_COLUMNS)


def scd2_replay(spark: SparkSession, loads: DataFrame, state_dir: str) -> DataFrame:
    """Type 2 history after versioning the first load and appending each later one.

    Whether an id is hot enough to spread its numbering is decided once, from
    the most rows that one id, or the null ids, have in a load.
    """
    largest, total = largest_key_share(loads, ["load_no", "id"])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skew = "always" if largest > max(total / max(tasks, 1), 100_000) else "never"

    def added(history: DataFrame | None, rows: DataFrame, n_rows: int) -> DataFrame:
        rows = rows.select(*QUOTE_COLUMNS)
        if history is None:
            return scd.scd2_first_load(rows, "id", version_order(), skew=skew)
        return scd.scd2_new_rows(history, rows, "id", version_order(), skew=skew, increment_rows=n_rows)

    out = scd.replay_loads(spark, loads.select("load_no", *QUOTE_COLUMNS), "load_no", state_dir, added)
    return out.select("id", "ver", "exchang", "company", "quote_date", "value")


def scd2_versions_direct(loads: DataFrame) -> DataFrame:
    """The type 2 replay result in one pass (used to check the replay).

    Non-null ids are numbered over all loads by load first; null ids restart
    at 1 in every load, and identical rows collapse.
    """
    order = [F.asc("load_no")] + version_order()
    nonnull = loads.where(F.col("id").isNotNull()).withColumn(
        "ver", F.row_number().over(Window.partitionBy("id").orderBy(*order)).cast("int"))
    nulls = loads.where(F.col("id").isNull()).withColumn(
        "ver", F.row_number().over(Window.partitionBy("load_no").orderBy(*version_order())).cast("int"))
    cols = ["id", "ver", "exchang", "company", "quote_date", "value"]
    return nonnull.select(*cols).unionByName(nulls.select(*cols)).distinct()


def snapshot_as_of(loads: DataFrame, as_of: str = "2026-02-28") -> DataFrame:
    """Newest row of each stock with quote_date on or before ``as_of``.

    Ties go to the greater load, then greater value, company and exchange,
    nulls lowest.  ``max`` of a struct is a partial aggregation.
    """
    q = loads.where(F.col("id").isNotNull() & (F.col("quote_date") <= F.lit(as_of).cast("date")))
    best = F.max(F.struct("quote_date", "load_no", "value", "company", "exchang")).alias("b")
    return q.groupBy("id").agg(best).select(
        F.col("b.load_no").alias("load_no"), "id", F.col("b.exchang").alias("exchang"),
        F.col("b.company").alias("company"), F.col("b.quote_date").alias("quote_date"),
        F.col("b.value").alias("value"),
    )


def recent_versions(loads: DataFrame, n: int = 3) -> DataFrame:
    """The newest ``n`` distinct rows of each stock with the value each replaced."""
    q = loads.where(F.col("id").isNotNull()).select("load_no", *QUOTE_COLUMNS).distinct()
    order = [F.desc("load_no"), F.desc("quote_date"), F.desc_nulls_last("value"),
             F.desc_nulls_last("company"), F.desc_nulls_last("exchang")]
    ranked = newest_with_previous(q, ["id"], order, n, "value", "recency", "previous_value")
    return ranked.select("id", "recency", "load_no", "quote_date", "value", "previous_value")


def key_range_scan(loads: DataFrame, start: int = 1, stop: int = 1001) -> DataFrame:
    """Rows with ``start <= id < stop`` and the chosen columns; the range reaches the scan."""
    return loads.where((F.col("id") >= start) & (F.col("id") < stop)) \
        .select("id", "load_no", "quote_date", "value")


def company_lookup(spark: SparkSession, loads: DataFrame, prefix: str, store: str) -> DataFrame:
    """Quotes of the companies whose names begin with ``prefix``, from a store sorted by company.

    The history and the increments are added to the store as two loads.  Once it stands, each
    lookup opens only the files whose range of names can hold the prefix
    (``key_ranges.read_prefix``).
    """
    for number, part in enumerate((F.col("load_no") == 0, F.coalesce(F.col("load_no") != 0, F.lit(True)))):
        key_ranges.add_load(loads.where(part), "company", store, number)
    return key_ranges.read_prefix(spark, store, "company", prefix, ["company", "id", "load_no", "quote_date", "value"])


def tall_by_load(loads: DataFrame) -> DataFrame:
    """One row per stock and load with the closing value, for all loads; rows without a value are left out.

    The closing row of a load has the greatest quote_date, ties by greater
    value (nulls lowest).
    """
    closing = loads.where(F.col("id").isNotNull()).groupBy("id", "load_no") \
        .agg(F.max(F.struct("quote_date", "value"))["value"].alias("value"))
    return closing.where(F.col("value").isNotNull())


def wide_by_load(loads: DataFrame, listed: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """One row per stock with its closing value in each listed load.

    The closing row of a load has the greatest quote_date, ties by greater
    value (nulls lowest).  Pivoting on listed values needs no extra pass to
    find the loads.
    """
    q = loads.where(F.col("id").isNotNull() & F.col("load_no").isin(*listed))
    closing = q.groupBy("id", "load_no").agg(F.max(F.struct("quote_date", "value")).alias("c"))
    wide = closing.groupBy("id").pivot("load_no", list(listed)).agg(F.first("c.value"))
    return wide.select("id", *[F.col(str(k)).alias(f"value_load{k}") for k in listed])


def market_trend(loads: DataFrame) -> DataFrame:
    """Per quoted day the stocks with a value, the mean of their values, and how many rose or fell.

    A value stays in force until the stock's next quote.  Each quote is turned into what it
    changes (a new stock, the difference to the value before), and the changes are summed over
    the days: no stock is repeated for the days on which it isn't quoted.
    """
    quotes = loads.where("id IS NOT NULL AND quote_date IS NOT NULL AND value IS NOT NULL") \
        .groupBy("id", F.col("quote_date").alias("day")).agg(F.max(F.struct("load_no", "value"))["value"].alias("value"))
    previous = F.lag("value").over(Window.partitionBy("id").orderBy("day"))
    changes = quotes.withColumn("previous", previous).groupBy("day").agg(
        F.count_if(F.col("previous").isNull()).alias("added"),
        F.sum(F.col("value") - F.coalesce("previous", F.lit(0.0))).alias("change"),
        F.count_if(F.col("value") > F.col("previous")).alias("risen"),
        F.count_if(F.col("value") < F.col("previous")).alias("fallen"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return changes.withColumn("stocks", F.sum("added").over(so_far)).select(
        "day", "stocks", (F.sum("change").over(so_far) / F.col("stocks")).alias("average_value"), "risen", "fallen")


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def _loads(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, root).quote_loads


def quote_market_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return market_trend(_loads(spark, root))


def _after_two_loads(spark: SparkSession, root: str, apply: Callable[[SparkSession, str, DataFrame], str], out: str) -> DataFrame:
    """The dimension below ``out`` after the history and the first increment, each a snapshot of its own."""
    loads = _loads(spark, root)
    for load_no in (0, 1):
        path = apply(spark, out, load_rows(loads, load_no))
    return spark.read.parquet(path)


def scd1_merge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _after_two_loads(spark, root, apply_scd1_increment, out or new_work_dir(spark, "scd1_merge"))


def scd2_merge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _after_two_loads(spark, root, apply_scd2_increment, out or new_work_dir(spark, "scd2_merge"))


def scd1_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return scd1_replay(spark, _loads(spark, root), new_work_dir(spark, "scd1_replay"))


def scd2_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return scd2_replay(spark, _loads(spark, root), new_work_dir(spark, "scd2_replay"))


def quote_snapshot_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_as_of(_loads(spark, root))


def quote_recent_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_versions(_loads(spark, root))


def quote_key_range_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return key_range_scan(_loads(spark, root))


def quote_company_lookup_job(spark: SparkSession, root: str, prefix: str = "D", store: str | None = None) -> DataFrame:
    return company_lookup(spark, _loads(spark, root), prefix, store or new_work_dir(spark, "quotes_by_company"))


def quote_wide_by_load_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_by_load(_loads(spark, root))


def quote_tall_by_load_job(spark: SparkSession, root: str) -> DataFrame:
    return tall_by_load(_loads(spark, root))


def apply_scd1_increment(spark: SparkSession, base: str, increment: DataFrame) -> str:
    """Apply a type 1 increment to the current snapshot below ``base``: the new
    state goes to a fresh snapshot folder, so the input is never overwritten
    while it is read.  Returns the new snapshot's path."""
    from tidewater.sources.io import current_snapshot, write_new_snapshot
    cur = current_snapshot(spark, base)
    state = spark.read.parquet(cur) if cur else increment.limit(0)
    return write_new_snapshot(scd.scd1_merge(state, increment.select(*QUOTE_COLUMNS), "id"), base)


def apply_scd2_increment(spark: SparkSession, base: str, increment: DataFrame) -> str:
    """Append an increment to the type 2 history below ``base`` as a new snapshot."""
    from tidewater.sources.io import current_snapshot, write_new_snapshot
    cur = current_snapshot(spark, base)
    rows = increment.select(*QUOTE_COLUMNS)
    if cur is None:
        state = scd.scd2_first_load(rows, "id", version_order())
    else:
        state = scd.scd2_merge(spark.read.parquet(cur), rows, "id", version_order(), history_is_set=True)
    return write_new_snapshot(state.select("id", "ver", "exchang", "company", "quote_date", "value"), base)

# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, for checking
# --------------------------------------------------------------------------

SCD1_MERGE_SQL = """
WITH h AS (SELECT id, exchang, company, quote_date, value FROM quote_loads WHERE load_no = 0),
i AS (SELECT id, exchang, company, quote_date, value FROM quote_loads WHERE load_no = 1)
SELECT * FROM h WHERE id IS NULL OR id NOT IN (SELECT id FROM i WHERE id IS NOT NULL)
UNION ALL SELECT * FROM i
"""

SCD1_REPLAY_LOADS_SQL = """
SELECT id, exchang, company, quote_date, value FROM quote_loads q
WHERE id IS NULL OR load_no = (SELECT max(load_no) FROM quote_loads m WHERE m.id = q.id)
"""

QUOTE_KEY_RANGE_SCAN_SQL = """
SELECT id, load_no, quote_date, value FROM quote_loads WHERE id >= 1 AND id < 1001
"""

QUOTE_COMPANY_LOOKUP_SQL = """
SELECT company, id, load_no, quote_date, value FROM quote_loads WHERE starts_with(company, 'D')
"""

QUOTE_SNAPSHOT_AS_OF_SQL = """
SELECT load_no, id, exchang, company, quote_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY quote_date DESC, load_no DESC,
         value DESC NULLS LAST, company DESC NULLS LAST, exchang DESC NULLS LAST) AS r
  FROM quote_loads WHERE id IS NOT NULL AND quote_date <= DATE '2026-02-28') WHERE r = 1
"""

QUOTE_RECENT_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT load_no, id, exchang, company, quote_date, value FROM quote_loads
           WHERE id IS NOT NULL),
r AS (SELECT *, row_number() OVER w AS recency, lead(value) OVER w AS previous_value FROM d
      WINDOW w AS (PARTITION BY id ORDER BY load_no DESC, quote_date DESC, value DESC NULLS LAST,
                   company DESC NULLS LAST, exchang DESC NULLS LAST))
SELECT id, CAST(recency AS INTEGER) AS recency, load_no, quote_date, value, previous_value
FROM r WHERE recency <= 3
"""

SCD2_MERGE_SQL = """
WITH h AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY quote_date NULLS FIRST, value NULLS FIRST,
                                              company NULLS FIRST, exchang NULLS FIRST) AS INTEGER) AS ver,
                  exchang, company, quote_date, value FROM quote_loads WHERE load_no = 0),
base AS (SELECT id, max(ver) AS b FROM h WHERE id IS NOT NULL GROUP BY id),
i AS (SELECT q.id, CAST(row_number() OVER (PARTITION BY q.id ORDER BY quote_date NULLS FIRST, value NULLS FIRST,
                                           company NULLS FIRST, exchang NULLS FIRST) + coalesce(base.b, 0) AS INTEGER) AS ver,
             exchang, company, quote_date, value
      FROM quote_loads q LEFT JOIN base ON q.id = base.id WHERE q.load_no = 1)
SELECT * FROM h UNION SELECT * FROM i
"""

SCD2_REPLAY_LOADS_SQL = """
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY load_no, quote_date NULLS FIRST, value NULLS FIRST,
                                   company NULLS FIRST, exchang NULLS FIRST) AS INTEGER) AS ver,
       exchang, company, quote_date, value
FROM quote_loads WHERE id IS NOT NULL
UNION
SELECT id, CAST(row_number() OVER (PARTITION BY load_no ORDER BY quote_date NULLS FIRST, value NULLS FIRST,
                                   company NULLS FIRST, exchang NULLS FIRST) AS INTEGER) AS ver,
       exchang, company, quote_date, value
FROM quote_loads WHERE id IS NULL
"""

QUOTE_WIDE_BY_LOAD_SQL = """
WITH c AS (SELECT id, load_no, value FROM (
             SELECT *, row_number() OVER (PARTITION BY id, load_no ORDER BY quote_date DESC NULLS LAST,
                                          value DESC NULLS LAST) AS r
             FROM quote_loads WHERE id IS NOT NULL AND load_no IN (0, 1, 2, 3)) WHERE r = 1)
SELECT id, max(value) FILTER (WHERE load_no = 0) AS value_load0, max(value) FILTER (WHERE load_no = 1) AS value_load1,
       max(value) FILTER (WHERE load_no = 2) AS value_load2, max(value) FILTER (WHERE load_no = 3) AS value_load3
FROM c GROUP BY id
"""

QUOTE_TALL_BY_LOAD_SQL = """
SELECT id, load_no, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id, load_no ORDER BY quote_date DESC NULLS LAST, value DESC NULLS LAST) AS r
  FROM quote_loads WHERE id IS NOT NULL)
WHERE r = 1 AND value IS NOT NULL
"""

QUOTE_MARKET_TREND_SQL = """
WITH q AS (SELECT id, quote_date AS day, value FROM quote_loads
           WHERE id IS NOT NULL AND quote_date IS NOT NULL AND value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id, quote_date ORDER BY load_no DESC, value DESC) = 1),
v AS (SELECT *, lag(value) OVER w AS previous, lead(day) OVER w AS until FROM q WINDOW w AS (PARTITION BY id ORDER BY day))
SELECT d.day, count(*) AS stocks, avg(v.value) AS average_value,
       count(*) FILTER (WHERE v.day = d.day AND v.value > v.previous) AS risen,
       count(*) FILTER (WHERE v.day = d.day AND v.value < v.previous) AS fallen
FROM (SELECT DISTINCT day FROM q) d JOIN v ON v.day <= d.day AND (v.until IS NULL OR v.until > d.day)
GROUP BY d.day
"""
