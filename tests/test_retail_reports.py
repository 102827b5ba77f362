"""Baskets, open orders, column profiles and user functions on small made-up rows."""

import datetime as dt
from decimal import Decimal

from tidewater.functions import udf
from tidewater.plans import retail, transactions


def test_products_ordered_together(spark, monkeypatch):
    monkeypatch.setattr(retail, "BASKET", 2)  # the order of three products is paired in two blocks
    bought = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (3, "C")]
    got = {tuple(r) for r in retail.product_pairs(spark.createDataFrame(bought, "order_number long, product_code string")).collect()}
    assert got == {("A", "B", 2, 2, 2, 1.5), ("A", "C", 1, 2, 2, 0.75), ("B", "C", 1, 2, 2, 0.75)}


def test_payments_settle_the_oldest_orders(spark):
    day = lambda n: dt.date(2026, 3, n)
    lines = [(1, 7, day(2), 7, "10.00", "Shipped"), (1, 5, day(1), 6, "10.00", "Shipped"), (1, 9, day(2), 2, "10.00", "Shipped"),
             (1, 4, day(1), 1, "99.00", "Cancelled"), (2, 1, day(1), 1, "0.05", "Shipped")]
    lines = [(c, o, d, n, Decimal(p), s) for c, o, d, n, p, s in lines]
    orders = spark.createDataFrame(lines, "customer_number long, order_number long, order_date date, quantity_ordered int, "
                                          "price_each decimal(10,2), status string")
    paid = spark.createDataFrame([(1, Decimal("40.00")), (1, Decimal("60.00")), (3, Decimal("5.00"))], "customer_number long, amount decimal(12,2)")
    got = {(r.order_number, float(r.settled), float(r.open_amount)) for r in retail.open_orders(paid, orders).collect()}
    assert got == {(5, 60, 0), (7, 40, 30), (9, 0, 20), (1, 0, 0.05)}


def test_column_profile_of_few_lines(spark):
    # Made-up lines: one amount is no number, one column is empty, a number needs more than 64 bits.
    values = ["1,,7,1.5,a,x,b,9223372036854775807,t", "2,,7,n/a,A,x ,b,9223372036854775808,t", "3,,+8,2,a,x,,1e3,t", "short"]
    lines = spark.createDataFrame([("txns/a/txns.txt", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    got = [tuple(r)[2:] for r in transactions.txn_column_profile(lines).orderBy("position").collect()]
    assert got == [("bigint", 3, 0, 3, "1", 1), ("string", 0, 3, 0, None, 0), ("bigint", 3, 0, 2, "7", 2), ("string", 3, 0, 3, "1.5", 1),
                   ("string", 3, 0, 2, "a", 2), ("string", 3, 0, 2, "x", 2), ("string", 2, 1, 1, "b", 2),
                   ("double", 3, 0, 3, "1e3", 1), ("string", 3, 0, 1, "t", 3)]


def test_user_function_merges_a_hot_key_in_parts(spark):
    rows = spark.range(0, 50_000, numPartitions=7).selectExpr("if(id % 10 = 0, cast(id % 3 AS string), null) AS k", "id AS v")
    got = {r.k: r.v for r in udf.merge_by_key(rows, ["k"], "v", lambda a, b: a + b, "bigint").collect()}
    want = {None: sum(i for i in range(50_000) if i % 10)} | {str(m): sum(i for i in range(0, 50_000, 10) if i % 3 == m) for m in range(3)}
    assert got == want
