"""Sales transaction jobs over raw text lines of transaction and customer files.

Transaction files (``txns/...``) hold
``txnid,dt,cid,amt,category,product,city,state,transtype`` lines; customer
files (``custs/...``) hold ``custid,fname,lname,age,profession`` lines.  Lines
are split on every comma with no quote handling; a transaction line is valid
with exactly nine fields, a customer line with exactly five.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators.aggregates import global_stats
from tidewater.operators.joins import broadcast_lookup
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.tables import Tables

TXN_PREFIX = "txns/"
CUSTOMER_PREFIX = "custs/"
TXN_FIELDS = ["txnid", "dt", "cid", "amt", "category", "product", "city", "state", "transtype"]
CUSTOMER_FIELDS = ["custid", "fname", "lname", "age", "profession"]
TXN_DATE_FORMAT = "MM-dd-yyyy"
# Fee per payment type: credit 2, cash 1 (matched exactly).
PAYMENT_FEES = [("credit", 2), ("cash", 1)]


def transaction_lines(lines: DataFrame) -> DataFrame:
    """Lines of the transaction files, with their fields split."""
    return lines.where(F.col("file_name").startswith(TXN_PREFIX)) \
        .withColumn("fields", C.split_fields("value", ","))


def transactions(lines: DataFrame) -> DataFrame:
    """Valid transaction lines (nine fields) with named text fields and a parsed amount."""
    t = transaction_lines(lines).where(F.size("fields") == len(TXN_FIELDS))
    named = [C.field(F.col("fields"), i).alias(n) for i, n in enumerate(TXN_FIELDS)]
    return t.select("file_name", "line_no", *named) \
        .withColumn("amount", C.parse_double("amt"))


def customers(lines: DataFrame) -> DataFrame:
    """Customer lines with exactly five fields; custid and age parsed, null if unparseable."""
    c = lines.where(F.col("file_name").startswith(CUSTOMER_PREFIX)) \
        .withColumn("fields", C.split_fields("value", ",")) \
        .where(F.size("fields") == len(CUSTOMER_FIELDS))
    named = [C.field(F.col("fields"), i).alias(n) for i, n in enumerate(CUSTOMER_FIELDS)]
    return c.select("file_name", "line_no", *named).select(
        "file_name", "line_no",
        C.parse_int("custid", "bigint").alias("custid"),
        "fname", "lname",
        C.parse_int("age", "int").alias("age"),
        "profession",
    )


def txn_ingest(lines: DataFrame) -> DataFrame:
    """Typed transaction table: ids as bigint, date as MM-dd-yyyy, amount as double."""
    t = transactions(lines)
    return t.select(
        "file_name", "line_no",
        C.parse_int("txnid", "bigint").alias("txnid"),
        C.parse_date("dt", TXN_DATE_FORMAT).alias("dt"),
        C.parse_int("cid", "bigint").alias("cid"),
        "amount", "category", "product", "city", "state", "transtype",
    )


def txn_rejects(lines: DataFrame) -> DataFrame:
    """Transaction lines that are not valid, with their field count, for the reject table."""
    t = transaction_lines(lines).where(F.size("fields") != len(TXN_FIELDS))
    return t.select("file_name", "line_no", "value", F.size("fields").alias("field_count"))


def _dialect_parse(lines: DataFrame, null_token: str) -> DataFrame:
    """All transaction lines typed by the dialect, with an ``_ok`` flag per line."""
    t = transaction_lines(lines)
    raw = {n: C.field(F.col("fields"), i) for i, n in enumerate(TXN_FIELDS)}
    norm = {n: F.when((r != F.lit(null_token)) & (r != F.lit("")), r) for n, r in raw.items()}
    typed = {
        "txnid": C.parse_int(norm["txnid"], "bigint"),
        "dt": C.parse_date(norm["dt"], TXN_DATE_FORMAT),
        "cid": C.parse_int(norm["cid"], "bigint"),
        "amt": C.parse_double(norm["amt"]),
    }
    ok = F.size("fields") == len(TXN_FIELDS)
    for n, v in typed.items():
        ok = ok & (norm[n].isNull() | v.isNotNull())
    out = [typed[n].alias(n) if n in typed else norm[n].alias(n) for n in TXN_FIELDS]
    return t.select("file_name", "line_no", *out, F.coalesce(ok, F.lit(False)).alias("_ok"))


def txn_dialect_read(lines: DataFrame, null_token: str = "n/a") -> DataFrame:
    """Transaction lines read in their CSV dialect, malformed rows dropped.

    Dialect: comma separator, no quoting, ``null_token`` and empty fields are
    null, dates MM-dd-yyyy.  A row is malformed when it has other than nine
    fields or a non-null field fails its type.
    """
    return _dialect_parse(lines, null_token).where("_ok").drop("_ok")


def txn_dialect_dropped(lines: DataFrame, null_token: str = "n/a") -> DataFrame:
    """Lines read, kept and dropped as malformed by the dialect read (one row)."""
    return _dialect_parse(lines, null_token).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_ok").alias("kept"),
        F.count_if(~F.col("_ok")).alias("dropped"),
    )


def txn_fee_lookup(lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Each valid transaction with its payment-type fee and amount plus fee.

    ``fees`` is a lookup of (transtype, fee) with one row per payment type;
    it is broadcast after a capped row count confirms it is small, so the
    transactions are never shuffled for the join.
    """
    t = transactions(lines)
    out = broadcast_lookup(t, fees.select("transtype", F.col("fee").cast("int")), "transtype", "left")
    return out.select(
        "file_name", "line_no", "txnid", "amount", "transtype", "fee",
        (F.col("amount") + F.col("fee")).alias("total"),
    )


def payment_fees(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAYMENT_FEES, "transtype string, fee int")


def txn_customer_join(lines: DataFrame) -> DataFrame:
    """Each valid transaction paired with every customer line of its customer id."""
    t = transactions(lines).select(C.parse_int("cid", "bigint").alias("custid"), "amount", "transtype")
    c = customers(lines).where(F.col("custid").isNotNull()).select("custid", "profession")
    return t.join(c, "custid", "inner").select("custid", "profession", "amount", "transtype")


def txn_city_stats(lines: DataFrame) -> DataFrame:
    """Per city: valid transactions and the sum, minimum and maximum amount."""
    return transactions(lines).groupBy("city").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def txn_exercise_or_jump(lines: DataFrame) -> DataFrame:
    """Lines whose category mentions EXERCISE or whose product starts with JUMP, any case."""
    t = transaction_lines(lines).where(F.size("fields") >= 6)
    category, product = C.field(F.col("fields"), 4), C.field(F.col("fields"), 5)
    hit = F.upper(category).contains("EXERCISE") | F.upper(product).startswith("JUMP")
    return t.where(hit).select("file_name", "line_no", category.alias("category"),
                               product.alias("product"))


def txn_without_value(lines: DataFrame, value: str = "credit") -> DataFrame:
    """Transaction lines none of whose fields is exactly ``value``."""
    t = transaction_lines(lines)
    return t.where(~F.array_contains("fields", value)).select("file_name", "line_no", "value")


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows drawn with replacement, the same for a seed however the input is split.

    Every row gets a Poisson number of copies at a rate that yields at least
    ``n`` rows with overwhelming probability; the rate doubles until it
    does.  The copies are then ordered by a random key and cut to ``n`` with a
    per-task top-n.  All random numbers are hashes of the row and the seed, so
    repeated rows are drawn together.
    """
    population = df.count() if n > 0 else 0
    if population == 0:
        return df.limit(0)
    rate = (n + 10 * math.sqrt(n) + 10) / population
    while True:
        drawn = _poisson_copies(df, rate, seed)
        if drawn.count() >= n:
            break
        rate *= 2
    order = F.xxhash64(F.lit(seed), "_slot", "_copy", *df.columns)
    return drawn.orderBy(order, *df.columns).limit(n).select(*df.columns)


def _poisson_copies(df: DataFrame, rate: float, seed: int) -> DataFrame:
    """Each row a Poisson number of times, as the sum of slots with a mean of at most 1."""
    slots = math.ceil(rate)
    mean = rate / slots
    chances = [math.exp(-mean) * mean ** k / math.factorial(k) for k in range(20)]
    upto = [sum(chances[:k + 1]) for k in range(20)]  # P(copies <= k)
    slotted = df.withColumn("_slot", F.explode(F.sequence(F.lit(1), F.lit(slots))))
    bits = F.shiftrightunsigned(F.xxhash64("_slot", F.lit(seed), *df.columns), 11)
    uniform = bits.cast("double") / float(1 << 53)
    copies = sum((uniform > p).cast("int") for p in upto)
    return slotted.withColumn("_n", copies).where("_n > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")


def txn_sample(lines: DataFrame, n: int = 20, seed: int = 30) -> DataFrame:
    population = lines.where(F.col("file_name").startswith(TXN_PREFIX)) \
        .select("file_name", "line_no", "value")
    return sample_rows(population, n, seed)


def txn_type_counts(lines: DataFrame) -> DataFrame:
    return transactions(lines).groupBy("transtype").agg(F.count(F.lit(1)).alias("txns"))


def txn_amount_moments(lines: DataFrame) -> DataFrame:
    """Count, sum, sum of squares, mean, min and max of the non-null amounts."""
    a = F.col("amount")
    return transactions(lines).agg(
        F.count(a).alias("n"),
        F.sum(a).alias("total"),
        F.sum(a * a).alias("sum_of_squares"),
        F.avg(a).alias("mean"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
    )


def txn_column_profile(lines: DataFrame) -> DataFrame:
    """What each field of the transaction lines holds: inferred type, gaps, distinct and commonest values.

    The values of all fields are counted in one shuffle; what is left is one row for each
    different value.
    """
    fields = transaction_lines(lines).where(F.size("fields") == len(TXN_FIELDS))
    counted = fields.select(F.posexplode("fields").alias("at", "value")).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    some = F.col("value") != ""
    whole = F.col("value").rlike("^[+-]?[0-9]+$") & F.col("value").try_cast("bigint").isNotNull()
    number = F.col("value").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    found = counted.groupBy("at").agg(
        F.bool_and(F.when(some, whole)).alias("whole"), F.bool_and(F.when(some, number)).alias("number"),
        F.sum(F.when(some, F.col("n")).otherwise(0)).alias("filled"), F.sum(F.when(some, 0).otherwise(F.col("n"))).alias("empty"),
        F.count_if(some).alias("distinct_values"), F.min(F.when(some, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    return found.select(
        (F.col("at") + 1).alias("position"), F.get(F.array(*map(F.lit, TXN_FIELDS)), F.col("at")).alias("column_name"),
        F.when(F.col("whole"), "bigint").when(F.col("number"), "double").otherwise("string").alias("inferred_type"),
        "filled", "empty", "distinct_values", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))


def sales_subtotals(lines: DataFrame) -> DataFrame:
    """Sales, revenue and buyers by month, state and category, with every subtotal.

    ``grain`` names the columns that a row is grouped by; the others are null.  Sales are
    summed per buyer first, so the eight groupings repeat those sums and not the lines.
    """
    by = ["month", "state", "category"]
    buyers = transactions(lines).select(
        F.date_format(C.parse_date("dt", TXN_DATE_FORMAT), "yyyy-MM").alias("month"), "state", "category",
        C.parse_int("cid", "bigint").alias("cid"), "amount",
    ).groupBy(*by, "cid").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    cube = buyers.cube(*by).agg(
        named.alias("grain"), F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
        F.count_distinct("cid").alias("customers"))
    grain = F.when(F.col("grain") == "", "total").otherwise(F.col("grain"))
    # without any sale there is no total either
    return cube.where("sales > 0").select(grain.alias("grain"), *by, "sales", "revenue", "customers")


def cash_sales_report(lines: DataFrame, state: str = "California", transtype: str = "cash") -> DataFrame:
    """Sum, max, min, count and mean of the sales of one payment type in one state."""
    t = transactions(lines).where(
        (F.col("state") == F.lit(state)) & (F.col("transtype") == F.lit(transtype))
        & F.col("amount").isNotNull()
    )
    return global_stats(t, "amount")


def customer_age_groups(lines: DataFrame) -> DataFrame:
    """Age group label, pilot flag and normalised profession per customer line."""
    c = customers(lines)
    return c.select(
        "file_name", "line_no", "custid", "fname", "lname",
        C.label_by_rule(F.col("age") < 40, "Middle Aged", "Old Age").alias("agegrp"),
        C.contains_flag("profession", "Pilot").alias("pilot"),
        C.trim_upper("profession").alias("profession_upper"),
    )


def customer_profession_stats(lines: DataFrame) -> DataFrame:
    """Per profession: oldest and youngest age, and customers over fifty with an id."""
    c = customers(lines)
    return c.groupBy("profession").agg(
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
        F.count_if((F.col("age") > 50) & F.col("custid").isNotNull()).alias("over_50"),
    )


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, root).txn_lines


def txn_ingest_job(spark: SparkSession, root: str, rejects: str | None = None, table: str | None = None) -> DataFrame:
    """Append the typed rows to ``table`` (else a new one), set invalid lines aside, and return the table."""
    folder = new_work_dir(spark, "txn_rejects")
    table = table or f"txns_{folder.rpartition('/')[2]}"
    run_ingest(_lines(spark, root), rejects or folder, table)
    return spark.table(table)


def txn_dialect_read_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_dialect_read(_lines(spark, root))


def txn_fee_lookup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Transactions with their fees, also written as text lines to ``out``."""
    fees = txn_fee_lookup(_lines(spark, root), payment_fees(spark))
    write_fee_lines(fees, out or new_work_dir(spark, "txn_fees"))
    return fees


def txn_customer_join_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_customer_join(_lines(spark, root))


def txn_city_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_city_stats(_lines(spark, root))


def txn_exercise_or_jump_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_exercise_or_jump(_lines(spark, root))


def txn_without_credit_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_without_value(_lines(spark, root), "credit")


def txn_sample_job(spark: SparkSession, root: str, n: int = 20, seed: int = 30) -> DataFrame:
    return txn_sample(_lines(spark, root), n, seed)


def txn_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_type_counts(_lines(spark, root))


def txn_amount_moments_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_amount_moments(_lines(spark, root))


def txn_sales_subtotals_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_subtotals(_lines(spark, root))


def cash_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return cash_sales_report(_lines(spark, root))


def customer_age_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_age_groups(_lines(spark, root))


def customer_profession_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_profession_stats(_lines(spark, root))


def txn_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_column_profile(_lines(spark, root))


def txn_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_rejects(_lines(spark, root))


def txn_dialect_dropped_job(spark: SparkSession, root: str) -> DataFrame:
    return txn_dialect_dropped(_lines(spark, root))

# --------------------------------------------------------------------------
# Publishing the outputs
# --------------------------------------------------------------------------

def run_ingest(lines: DataFrame, reject_path: str, table: str) -> None:
    """Write invalid lines (file, line number, field count) to a reject folder and
    append the typed rows to a managed table."""
    txn_rejects(lines).write.mode("overwrite").parquet(reject_path)
    txn_ingest(lines).write.mode("append").format("parquet").saveAsTable(table)


def write_fee_lines(fees: DataFrame, path: str) -> None:
    """The fee lookup result as '~'-separated text lines, replacing earlier output."""
    from tidewater.sources.io import write_text
    write_text(fees, path, sep="~", mode="overwrite")

# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, for checking
# --------------------------------------------------------------------------

_STRIP = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sql_num(x: str, typ: str, pattern: str) -> str:
    s = _STRIP.format(x=x)
    return f"CASE WHEN regexp_matches({s}, '{pattern}') THEN TRY_CAST({s} AS {typ}) END"


_INT_RE = "^[+-]?[0-9]+$"
_DEC_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Valid transaction lines (nine fields) and customer lines (five fields).
TRANSACTIONS_SQL = f"""
WITH t0 AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM txn_lines
            WHERE starts_with(file_name, 'txns/')),
txns AS (SELECT file_name, line_no, f[1] AS txnid, f[2] AS dt, f[3] AS cid, f[4] AS amt,
                f[5] AS category, f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS transtype,
                {_sql_num('f[4]', 'DOUBLE', _DEC_RE)} AS amount
         FROM t0 WHERE len(f) = 9),
c0 AS (SELECT file_name, line_no, string_split(value, ',') AS f FROM txn_lines
       WHERE starts_with(file_name, 'custs/')),
custs AS (SELECT file_name, line_no, {_sql_num('f[1]', 'BIGINT', _INT_RE)} AS custid, f[2] AS fname,
                 f[3] AS lname, {_sql_num('f[4]', 'INTEGER', _INT_RE)} AS age, f[5] AS profession
          FROM c0 WHERE len(f) = 5)
"""

TXN_INGEST_SQL = TRANSACTIONS_SQL + f"""
SELECT file_name, line_no, {_sql_num('txnid', 'BIGINT', _INT_RE)} AS txnid,
       CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) AS dt, {_sql_num('cid', 'BIGINT', _INT_RE)} AS cid,
       amount, category, product, city, state, transtype
FROM txns
"""

TXN_CITY_STATS_SQL = TRANSACTIONS_SQL + """
SELECT city, count(*) AS txns, sum(amount) AS total, min(amount) AS min_amount,
       max(amount) AS max_amount FROM txns GROUP BY city
"""

TXN_SALES_SUBTOTALS_SQL = TRANSACTIONS_SQL + f"""
, sales AS (SELECT strftime(try_strptime(dt, '%m-%d-%Y'), '%Y-%m') AS month, state, category, amount,
                   {_sql_num('cid', 'BIGINT', _INT_RE)} AS buyer FROM txns)
SELECT ['total', 'category', 'state', 'state+category', 'month', 'month+category', 'month+state', 'month+state+category'
       ][8 - grouping_id(month, state, category)] AS grain,
       month, state, category, count(*) AS sales, sum(amount) AS revenue, count(DISTINCT buyer) AS customers
FROM sales GROUP BY CUBE (month, state, category) HAVING count(*) > 0
"""

TXN_TYPE_COUNTS_SQL = TRANSACTIONS_SQL + "SELECT transtype, count(*) AS txns FROM txns GROUP BY transtype"

TXN_AMOUNT_MOMENTS_SQL = TRANSACTIONS_SQL + """
SELECT count(amount) AS n, sum(amount) AS total, sum(amount * amount) AS sum_of_squares,
       avg(amount) AS mean, min(amount) AS min, max(amount) AS max FROM txns
"""

CASH_SALES_REPORT_SQL = TRANSACTIONS_SQL + """
SELECT sum(amount) AS total, max(amount) AS max, min(amount) AS min, count(amount) AS count,
       avg(amount) AS mean
FROM txns WHERE state = 'California' AND transtype = 'cash' AND amount IS NOT NULL
"""

TXN_CUSTOMER_JOIN_SQL = TRANSACTIONS_SQL + f"""
SELECT c.custid, c.profession, t.amount, t.transtype
FROM txns t JOIN custs c ON c.custid = {_sql_num('t.cid', 'BIGINT', _INT_RE)}
"""

TXN_FEE_LOOKUP_SQL = TRANSACTIONS_SQL + """
, fees AS (SELECT * FROM (VALUES ('credit', 2), ('cash', 1)) AS v(transtype, fee))
SELECT t.file_name, t.line_no, t.txnid, t.amount, t.transtype, CAST(fees.fee AS INTEGER) AS fee,
       t.amount + fees.fee AS total
FROM txns t LEFT JOIN fees ON t.transtype = fees.transtype
"""

TXN_EXERCISE_OR_JUMP_SQL = """
SELECT file_name, line_no, f[5] AS category, f[6] AS product
FROM (SELECT *, string_split(value, ',') AS f FROM txn_lines WHERE starts_with(file_name, 'txns/'))
WHERE len(f) >= 6 AND (contains(upper(f[5]), 'EXERCISE') OR starts_with(upper(f[6]), 'JUMP'))
"""

TXN_WITHOUT_CREDIT_SQL = """
SELECT file_name, line_no, value FROM txn_lines
WHERE starts_with(file_name, 'txns/') AND NOT list_contains(string_split(value, ','), 'credit')
"""

CUSTOMER_AGE_GROUPS_SQL = TRANSACTIONS_SQL + f"""
SELECT file_name, line_no, custid, fname, lname,
       CASE WHEN age < 40 THEN 'Middle Aged' ELSE 'Old Age' END AS agegrp,
       coalesce(contains(profession, 'Pilot'), false) AS pilot,
       upper({_STRIP.format(x='profession')}) AS profession_upper
FROM custs
"""

CUSTOMER_PROFESSION_STATS_SQL = TRANSACTIONS_SQL + """
SELECT profession, max(age) AS max_age, min(age) AS min_age,
       count(*) FILTER (WHERE age > 50 AND custid IS NOT NULL) AS over_50
FROM custs GROUP BY profession
"""

TXN_DIALECT_READ_SQL = f"""
WITH t AS (SELECT file_name, line_no, list_transform(string_split(value, ','),
                  lambda x: CASE WHEN x = 'n/a' OR x = '' THEN NULL ELSE x END) AS f
           FROM txn_lines WHERE starts_with(file_name, 'txns/')),
typed AS (SELECT file_name, line_no, f, {_sql_num('f[1]', 'BIGINT', _INT_RE)} AS txnid,
                 CAST(try_strptime(f[2], '%m-%d-%Y') AS DATE) AS dt, {_sql_num('f[3]', 'BIGINT', _INT_RE)} AS cid,
                 {_sql_num('f[4]', 'DOUBLE', _DEC_RE)} AS amt
          FROM t WHERE len(f) = 9)
SELECT file_name, line_no, txnid, dt, cid, amt, f[5] AS category, f[6] AS product, f[7] AS city,
       f[8] AS state, f[9] AS transtype
FROM typed
WHERE (f[1] IS NULL OR txnid IS NOT NULL) AND (f[2] IS NULL OR dt IS NOT NULL)
  AND (f[3] IS NULL OR cid IS NOT NULL) AND (f[4] IS NULL OR amt IS NOT NULL)
"""

TXN_REJECTS_SQL = """
SELECT file_name, line_no, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM txn_lines WHERE starts_with(file_name, 'txns/') AND len(string_split(value, ',')) <> 9
"""

TXN_DIALECT_DROPPED_SQL = f"""
SELECT (SELECT count(*) FROM txn_lines WHERE starts_with(file_name, 'txns/')) AS lines,
       count(*) AS kept,
       (SELECT count(*) FROM txn_lines WHERE starts_with(file_name, 'txns/')) - count(*) AS dropped
FROM ({TXN_DIALECT_READ_SQL})
"""

TXN_COLUMN_PROFILE_SQL = f"""
WITH v AS (SELECT unnest(range(1, 10)) AS position, unnest({TXN_FIELDS}) AS column_name, unnest(f) AS value
           FROM (SELECT string_split(value, ',') AS f FROM txn_lines WHERE starts_with(file_name, 'txns/')) WHERE len(f) = 9),
n AS (SELECT position, column_name, value, count(*) AS n FROM v GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY n DESC, value) AS r FROM n WHERE value <> '')
SELECT CAST(n.position AS INTEGER) AS position, n.column_name,
       CASE WHEN bool_and(regexp_matches(n.value, '{_INT_RE}') AND TRY_CAST(n.value AS BIGINT) IS NOT NULL) FILTER (WHERE n.value <> '') THEN 'bigint'
            WHEN bool_and(regexp_matches(n.value, '{_DEC_RE}')) FILTER (WHERE n.value <> '') THEN 'double' ELSE 'string' END AS inferred_type,
       CAST(coalesce(sum(n.n) FILTER (WHERE n.value <> ''), 0) AS BIGINT) AS filled,
       CAST(coalesce(sum(n.n) FILTER (WHERE n.value = ''), 0) AS BIGINT) AS empty,
       count(*) FILTER (WHERE n.value <> '') AS distinct_values,
       any_value(top.value) AS top_value, coalesce(any_value(top.n), 0) AS top_count
FROM n LEFT JOIN top ON top.position = n.position AND top.r = 1 GROUP BY n.position, n.column_name
"""
