"""The jobs' publishing steps, written to scratch folders and read back."""

import os

from pyspark.sql import functions as F

from tidewater.plans import  retail, transactions
from tidewater.sources.tables import Tables

from .conftest import data


def test_transaction_outputs(spark, scratch):
    lines = Tables(spark, data("sf0.001")).txn_lines
    transactions.run_ingest(lines, f"{scratch}/rejects", "txn_test")
    assert spark.table("txn_test").count() == transactions.txn_ingest(lines).count()
    spark.sql("DROP TABLE txn_test")
    fees = transactions.txn_fee_lookup(lines, transactions.payment_fees(spark))
    transactions.write_fee_lines(fees, f"{scratch}/fees")
    transactions.write_fee_lines(fees, f"{scratch}/fees")
    text = spark.read.text(f"{scratch}/fees")
    assert text.count() == fees.count()
    assert text.where(F.size(F.split("value", "~", -1)) != 7).count() == 0


def test_retail_outputs(spark, scratch):
    t = Tables(spark, data("sf0.001"))
    retail.export_payment_lines(t.shop_payments, f"{scratch}/pay")
    assert spark.read.options(header=True).csv(f"{scratch}/pay").count() == t.shop_payments.count()
    docs = retail.stock_documents(t.shop_payments, t.shop_order_lines)
    retail.publish_stock_documents(docs, f"{scratch}/docs")
    retail.publish_stock_documents(docs, f"{scratch}/docs")
    assert spark.read.json(f"{scratch}/docs").count() == 2 * docs.count()  # no id: a replay duplicates
    mart = retail.retail_mart(t.shop_payments, t.shop_order_lines)
    loc = f"{scratch}/mart"
    retail.load_retail_mart(spark, mart, "mart_test_db", "mart", loc)
    retail.load_retail_mart(spark, mart, "mart_test_db", "mart", loc, mode="append")
    assert spark.table("mart_test_db.mart").count() == 2 * mart.count()
    retail.load_retail_mart(spark, mart, "mart_test_db", "mart", loc, mode="overwrite")
    assert spark.table("mart_test_db.mart").count() == mart.count()
    spark.sql("DROP TABLE mart_test_db.mart")
    assert os.path.isdir(loc)  # external data is kept
    spark.sql("DROP DATABASE mart_test_db")


def test_ingest_appends_to_its_table(spark, scratch):
    once = transactions.txn_ingest_job(spark, data("sf0.001"), f"{scratch}/rejects", "ingest_test").count()
    assert transactions.txn_ingest_job(spark, data("sf0.001"), f"{scratch}/rejects", "ingest_test").count() == 2 * once
    assert spark.read.parquet(f"{scratch}/rejects").count() == transactions.txn_rejects(Tables(spark, data("sf0.001")).txn_lines).count()
    spark.sql("DROP TABLE ingest_test")
