"""Customer master jobs: exchange files for partners, and the words of professions.

Partners take the customer master as XML, JSON lines, CSV or plain text, or read
it from a catalog table.  The exchange writes all of them and reports what each
holds when it is read back, so a broken export shows before it is sent.
"""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.functions import udf
from tidewater.plans.transactions import CUSTOMER_FIELDS, TRANSACTIONS_SQL, customers, transactions
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources import io
from tidewater.sources.tables import Tables

EXPORT_SCHEMA = "custid bigint, fname string, lname string, age int, profession string"
#: Rows of one exported CSV file; partners load the files one by one.
ROWS_PER_FILE = 1_000_000

REPORT = """
SELECT format, count(*) AS customers, sum(age) AS age_total,
       sum(coalesce(length(fname), 0) + coalesce(length(lname), 0) + coalesce(length(profession), 0)) AS text_chars
FROM exchanged_customers GROUP BY format
"""


def export_rows(lines: DataFrame) -> DataFrame:
    """Customers with an id; runs of white space and control characters become one space."""
    def clean(name: str):
        return F.trim(F.regexp_replace(name, r"[\x00-\x20\x7F\x85]+", " ")).alias(name)

    return customers(lines).where("custid IS NOT NULL") \
        .select("custid", clean("fname"), clean("lname"), "age", clean("profession"))


def exchange(spark: SparkSession, rows: DataFrame, work_dir: str) -> DataFrame:
    """Write ``rows`` in every exchange format below ``work_dir`` and read each back.

    One row per format: customers, the sum of their ages and the characters of
    their texts.  The report is kept in ``work_dir``, too.
    """
    rows.write.option("rowTag", "customer").option("rootTag", "customers").xml(f"{work_dir}/xml")
    io.write_json(rows, f"{work_dir}/json", codec="gzip")
    io.write_text(rows, f"{work_dir}/text", sep=",")
    sized, options = io.sized_output(rows, max_rows_per_file=ROWS_PER_FILE)
    io.write_csv(sized, f"{work_dir}/csv", **options)

    table = f"customers_{uuid.uuid4().hex}"
    io.external_table(spark, table, rows.schema, "parquet", f"{work_dir}/table")
    io.load_into_table(spark, f"{work_dir}/csv", table, header=True)

    fields = F.split("value", ",", -1)
    back = {
        "xml": io.read_xml(spark, f"{work_dir}/xml", "customer", EXPORT_SCHEMA),
        "json": io.read_json(spark, f"{work_dir}/json", EXPORT_SCHEMA),
        "csv": io.read_csv_inferred(spark, f"{work_dir}/csv", CUSTOMER_FIELDS, header=True),
        "text": io.read_text(spark, f"{work_dir}/text").select(
            *[fields[i].alias(name) for i, name in enumerate(CUSTOMER_FIELDS)]),
        "table": io.read_table(spark, table),
    }
    every = None
    for name, read in back.items():
        one = read.select(F.lit(name).alias("format"), "fname", "lname", F.expr("try_cast(age AS int)").alias("age"), "profession")
        every = one if every is None else every.union(one)
    io.write_parquet(io.sql_over_views(spark, REPORT, exchanged_customers=every), f"{work_dir}/report")
    spark.sql(f"DROP TABLE {table}")  # its files stay
    return io.read_parquet(spark, f"{work_dir}/report")


def _words(text: str | None) -> Iterator[tuple[str]]:
    for word in (text or "").split(" "):
        if word:
            yield (word,)


def _without_accents(words: pd.Series) -> pd.Series:
    return words.map(lambda w: "".join(c for c in unicodedata.normalize("NFD", w) if not unicodedata.combining(c)))


def _widest_gap(ages: pd.Series) -> int:
    """The largest difference between two ages that follow each other."""
    return int(ages.sort_values().diff().fillna(0).max())


def profession_words(lines: DataFrame) -> DataFrame:
    """Per word of a profession, in capitals without accents: customers and the widest gap in their ages.

    Customers are counted by profession and age first, so the user functions
    see each pair once, and a word's group holds no more rows than there are ages.
    """
    udf.register_sql_function(lines.sparkSession, "in_capitals", "s STRING", "STRING", "upper(trim(s))")
    counted = customers(lines).groupBy("profession", "age").agg(F.count(F.lit(1)).alias("customers"))
    words = udf.rows_per_input(counted, _words, "word string", ["profession"])
    plain = udf.pandas_column(_without_accents, "string")
    by_age = words.select(plain(F.expr("in_capitals(word)")).alias("word"), "age", "customers") \
        .groupBy("word", "age").agg(F.sum("customers").alias("customers"))
    gaps = udf.reduce_by_key(by_age.where("age IS NOT NULL"), "word", "age", _widest_gap, "int", "widest_age_gap")
    return by_age.groupBy("word").agg(F.sum("customers").alias("customers")).join(gaps, "word", "left")


def distinct_words(text: str | None) -> Iterator[tuple[str]]:
    """The distinct pieces of a text between single spaces."""
    for word in dict.fromkeys((text or "").split(" ")):
        if word:
            yield (word,)


def profession_product_words(lines: DataFrame, clean: str = r"upper(regexp_replace(s, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', ''))",
                             split: Callable[[str | None], Iterator[tuple[str]]] = distinct_words,
                             smaller: Callable[[float, float], float] = min) -> DataFrame:
    """Sales by the customer's profession and each word of the product: how many, and the smallest.

    The three functions are the analyst's: ``clean``, a SQL expression over ``s`` that is also
    callable from SQL as ``clean_profession``; ``split``, which yields the words of a
    product; and ``smaller``, which merges two amounts.
    """
    udf.register_sql_function(lines.sparkSession, "clean_profession", "s STRING", "STRING", clean)
    sales = transactions(lines).select(C.parse_int("cid", "bigint").alias("custid"), "product", "amount")
    buyers = customers(lines).select("custid", F.expr("clean_profession(profession)").alias("profession"))
    words = udf.rows_per_input(sales.select("product").distinct(), split, "word string", ["product"])
    sold = sales.join(buyers, "custid").join(words, "product").select("profession", "word", "amount")
    counts = sold.groupBy("profession", "word").agg(F.count(F.lit(1)).alias("sales"))
    least = udf.merge_by_key(sold, ["profession", "word"], "amount", smaller).withColumnRenamed("amount", "smallest")
    return counts.join(least, ["profession", "word"], "left")


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def customer_exchange_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return exchange(spark, export_rows(Tables(spark, root).txn_lines), new_work_dir(spark, "customer_exchange"))


def profession_words_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return profession_words(Tables(spark, root).txn_lines)


def profession_product_words_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return profession_product_words(Tables(spark, root).txn_lines)


# --------------------------------------------------------------------------
# The same results in SQL
# --------------------------------------------------------------------------

_CLEAN = r"coalesce(length(trim(regexp_replace({}, '[\x00-\x20\x7F\x{{85}}]+', ' ', 'g'))), 0)"

CUSTOMER_EXCHANGE_SQL = TRANSACTIONS_SQL + f"""
SELECT format, count(*) AS customers, sum(age) AS age_total,
       sum({_CLEAN.format('fname')} + {_CLEAN.format('lname')} + {_CLEAN.format('profession')}) AS text_chars
FROM custs, (VALUES ('xml'), ('json'), ('csv'), ('text'), ('table')) f(format)
WHERE custid IS NOT NULL GROUP BY format
"""

PROFESSION_WORDS_SQL = TRANSACTIONS_SQL + """
, w AS (SELECT upper(strip_accents(word)) AS word, age
        FROM (SELECT unnest(string_split(profession, ' ')) AS word, age FROM custs) WHERE word <> ''),
gaps AS (SELECT word, age - lag(age) OVER (PARTITION BY word ORDER BY age) AS gap FROM w WHERE age IS NOT NULL),
widest AS (SELECT word, coalesce(max(gap), 0) AS widest_age_gap FROM gaps GROUP BY word)
SELECT w.word, count(*) AS customers, any_value(widest_age_gap) AS widest_age_gap
FROM w LEFT JOIN widest USING (word) GROUP BY w.word
"""

PROFESSION_PRODUCT_WORDS_SQL = TRANSACTIONS_SQL + r"""
, sales AS (SELECT CASE WHEN regexp_matches(id, '^[+-]?[0-9]+$') THEN TRY_CAST(id AS BIGINT) END AS custid, amount,
                   unnest(list_distinct(string_split(product, ' '))) AS word
            FROM (SELECT *, regexp_replace(cid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id FROM txns))
SELECT upper(regexp_replace(c.profession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS profession, s.word,
       count(*) AS sales, min(s.amount) AS smallest
FROM sales s JOIN custs c USING (custid) WHERE s.word <> '' GROUP BY ALL
"""
