"""Retail jobs over the shop database extracts: the payment-by-order-line mart,
exports, search documents and sales reports.

``shop_payments`` holds customers joined to their payments and
``shop_order_lines`` orders joined to their lines and products, as the shop
database returns them when it runs the source joins itself.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators.aggregates import top_k
from tidewater.operators.joins import cogroup_by_key
from tidewater.session import ensure_utc, new_work_dir
from tidewater.sources.tables import Tables

# Marginal levy brackets: (rate, lower, upper); 10% above 300,000, 20% above
# 400,000 and 30% above 500,000.
LEVY_BRACKETS = [
    (Decimal("0.10"), Decimal("300000"), Decimal("400000")),
    (Decimal("0.20"), Decimal("400000"), Decimal("500000")),
    (Decimal("0.30"), Decimal("500000"), None),
]

MART_COLUMNS = [
    "customernumber", "customername", "contactfullname", "addressline1", "city", "state",
    "country", "phone", "creditlimit", "checknum", "checkamt", "ordernumber", "shippeddate",
    "status", "comments", "productcode", "quantityordered", "priceeach", "orderlinenumber",
    "productname", "productline", "productscale", "productvendor", "productdescription",
    "quantityinstock", "buyprice", "msrp", "orderdate",
]


def payment_order_pairs(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every payment paired with every order line of the same customer.

    This many-to-many grain is the mart's by design.  A customer with many
    payments and lines produces a large partition; adaptive skew-join
    handling splits it across tasks.
    """
    return payments.alias("p").join(lines.alias("l"), "customer_number", "inner")


def retail_mart(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """The 28-column mart at payment-by-order-line grain.

    Summing ``checkamt`` over the mart double-counts payments; that is the
    grain, not an error.
    """
    j = payment_order_pairs(payments, lines)
    phone = F.when(F.col("p.phone").rlike("^[0-9]+$"), F.col("p.phone").try_cast("bigint"))
    return j.select(
        F.col("customer_number").cast("string").alias("customernumber"),
        F.col("p.customer_name").alias("customername"),
        C.concat_fields("p.contact_first_name", F.lit(" "), "p.contact_last_name").alias("contactfullname"),
        F.col("p.address_line1").alias("addressline1"),
        F.col("p.city").alias("city"),
        F.col("p.state").alias("state"),
        F.col("p.country").alias("country"),
        phone.alias("phone"),
        F.col("p.credit_limit").cast("float").alias("creditlimit"),
        F.col("p.check_number").alias("checknum"),
        F.col("p.amount").try_cast("int").alias("checkamt"),
        F.col("l.order_number").cast("string").alias("ordernumber"),
        F.col("l.shipped_date").alias("shippeddate"),
        F.col("l.status").alias("status"),
        F.col("l.comments").alias("comments"),
        F.col("l.product_code").alias("productcode"),
        F.col("l.quantity_ordered").alias("quantityordered"),
        F.col("l.price_each").cast("double").alias("priceeach"),
        F.col("l.order_line_number").alias("orderlinenumber"),
        F.col("l.product_name").alias("productname"),
        F.col("l.product_line").alias("productline"),
        F.col("l.product_scale").alias("productscale"),
        F.col("l.product_vendor").alias("productvendor"),
        F.col("l.product_description").alias("productdescription"),
        F.col("l.quantity_in_stock").alias("quantityinstock"),
        F.col("l.buy_price").cast("double").alias("buyprice"),
        F.col("l.msrp").cast("double").alias("msrp"),
        F.col("l.order_date").alias("orderdate"),
    )


def load_retail_mart(spark: SparkSession, mart: DataFrame, database: str, table: str,
                     location: str, mode: str = "append") -> None:
    """Create the mart database and external ORC table if absent, then insert by position.

    ``mode`` is ``append`` or ``overwrite``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mart.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING orc LOCATION '{location}'"
    )
    mart.write.insertInto(f"{database}.{table}", overwrite=(mode == "overwrite"))


def payment_export_lines(payments: DataFrame) -> DataFrame:
    """One packed line per payment: ``customer~check~limit$amount~date`` (null if a part is)."""
    return payments.select(
        C.concat_fields(
            F.col("customer_number").cast("string"), F.lit("~"), "check_number", F.lit("~"),
            F.col("credit_limit").cast("decimal(38,2)").cast("string"), F.lit("$"),
            F.col("amount").cast("decimal(38,2)").cast("string"), F.lit("~"),
            F.date_format("payment_date", "yyyy-MM-dd"),
        ).alias("line")
    )


def stock_documents(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer, stock and list-price documents at the mart's grain (no document id)."""
    j = payment_order_pairs(payments, lines)
    return j.select(
        F.col("customer_number").cast("string").alias("customernumber"),
        F.col("p.customer_name").alias("customername"),
        F.col("p.city").alias("city"),
        F.col("l.quantity_in_stock").alias("quantityinstock"),
        F.col("l.msrp").cast("double").alias("msrp"),
        F.col("l.order_date").alias("orderdate"),
    )


def customer_activity(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer, sorted distinct check numbers beside sorted distinct order numbers."""
    out = cogroup_by_key(payments, lines, "customer_number", "check_number", "order_number")
    return out.select("customer_number", F.col("check_number").alias("checks"),
                      F.col("order_number").alias("orders"))


def product_line_sales(lines: DataFrame) -> DataFrame:
    """Monthly revenue, units and orders per product line."""
    return lines.groupBy("product_line", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum(F.col("quantity_ordered") * F.col("price_each")).cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.count_distinct("order_number").alias("orders"),
    )


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units ordered, ties by product code."""
    units = lines.groupBy("product_code").agg(
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.max("product_name").alias("product_name"),
    )
    ranked = top_k(units, [F.desc("units"), F.asc("product_code")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_code", "product_name", "units")


def customer_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_number").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total"),
        F.max("credit_limit").alias("credit_limit"),
        F.max("customer_name").alias("customer_name"),
    )


def customer_levy(payments: DataFrame) -> DataFrame:
    """Marginal levy on each customer's payment total, exact to a tenth of a cent."""
    t = customer_totals(payments)
    tax = C.progressive_tax(F.col("total"), [(F.lit(r), F.lit(lo), None if hi is None else F.lit(hi))
                                             for r, lo, hi in LEVY_BRACKETS])
    return t.select("customer_number", "total", tax.cast("decimal(38,3)").alias("tax"))


def credit_ratio(payments: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Customers whose payment total exceeds their credit limit by more than ``threshold``."""
    t = customer_totals(payments)
    ratio = F.when(F.col("credit_limit") != 0,
                   F.col("total").cast("double") / F.col("credit_limit").cast("double"))
    out = t.select("customer_number", "customer_name", "total", "credit_limit", ratio.alias("ratio"))
    return out.where(F.col("ratio") > threshold)


#: Products of an order that are paired in one task.
BASKET = 500


def product_pairs(lines: DataFrame) -> DataFrame:
    """Products ordered together: in how many orders, beside those of each, and the lift over chance.

    An order's products meet in blocks of ``BASKET``, so a very large order is many tasks.
    """
    bought = lines.select("order_number", "product_code").distinct()
    blocks = bought.groupBy("order_number").agg(F.ceil(F.count(F.lit(1)) / BASKET).alias("blocks"))
    bought = bought.join(blocks, "order_number")
    left = bought.select("order_number", F.pmod(F.xxhash64("product_code"), "blocks").alias("block"), F.col("product_code").alias("product_a"))
    right = bought.select("order_number", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
                          F.col("product_code").alias("product_b"))
    together = left.join(right, ["order_number", "block"]).where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        together = together.join(orders.withColumnsRenamed({"product_code": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    total = blocks.count()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def open_orders(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """What each order owes once the customer's payments have settled the oldest orders first.

    Sums are exact.  They run over a customer's days first and then over the orders of
    a day, so the orders of a busy customer are dealt to tasks by day.
    """
    price = F.col("quantity_ordered").cast("decimal(10,0)") * F.col("price_each")
    orders = lines.where("status <> 'Cancelled'").groupBy("customer_number", "order_number") \
        .agg(F.min("order_date").alias("order_date"), F.sum(price).cast("decimal(38,2)").alias("order_total"))
    by_day = Window.partitionBy("customer_number").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(38,2)")
    days = orders.groupBy("customer_number", "order_date").agg(F.sum("order_total").alias("total")) \
        .withColumn("before", F.coalesce(F.sum("total").over(by_day), none)).drop("total")
    paid = payments.groupBy("customer_number").agg(F.sum("amount").cast("decimal(38,2)").alias("paid"))
    of_day = Window.partitionBy("customer_number", "order_date").orderBy("order_number").rowsBetween(Window.unboundedPreceding, -1)
    owed = orders.join(days, ["customer_number", "order_date"]).join(paid, "customer_number", "left") \
        .withColumn("left", F.coalesce("paid", none) - F.col("before") - F.coalesce(F.sum("order_total").over(of_day), none))
    settled = F.greatest(F.least("order_total", "left"), none).cast("decimal(38,2)")
    return owed.select("customer_number", "order_number", "order_date", "order_total", settled.alias("settled"),
                       (F.col("order_total") - settled).cast("decimal(38,2)").alias("open_amount"))


def payment_cells(payments: DataFrame) -> DataFrame:
    """The payments as sparse cells, one for each value that isn't null, named by row and column."""
    keys = ["customer_number", "check_number"]
    columns = [c for c in payments.columns if c not in keys]
    row_key = F.concat_ws(":", F.col("customer_number").cast("string"), "check_number").alias("row_key")
    wide = payments.select(row_key, *[F.col(c).cast("string").alias(c) for c in columns])
    return wide.unpivot("row_key", columns, "qualifier", "value").where("value IS NOT NULL")


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------

def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def retail_mart_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return retail_mart(t.shop_payments, t.shop_order_lines)


def retail_mart_load_job(spark: SparkSession, root: str, mode: str = "append") -> DataFrame:
    """Two loads of the mart into a new external table, and what the table then holds."""
    t = _tables(spark, root)
    folder = new_work_dir(spark, "retail_mart")
    table = f"mart_{folder.rpartition('/')[2]}"
    for _ in range(2):
        load_retail_mart(spark, retail_mart(t.shop_payments, t.shop_order_lines), "retail", table, folder, mode)
    return spark.table(f"retail.{table}")


def retail_product_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs(_tables(spark, root).shop_order_lines)


def retail_open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return open_orders(t.shop_payments, t.shop_order_lines)


def retail_payment_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_cells(_tables(spark, root).shop_payments)


def retail_payment_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The packed payment lines, also written as a CSV folder to ``out``."""
    payments = _tables(spark, root).shop_payments
    export_payment_lines(payments, out or new_work_dir(spark, "payment_lines"))
    return payment_export_lines(payments)


def retail_stock_documents_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The documents that ``out`` holds once those of this run are appended."""
    t, out = _tables(spark, root), out or new_work_dir(spark, "stock_documents")
    docs = stock_documents(t.shop_payments, t.shop_order_lines)
    publish_stock_documents(docs, out)
    return spark.read.schema(docs.schema).json(out)


def retail_customer_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return customer_activity(t.shop_payments, t.shop_order_lines)


def retail_product_line_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return product_line_sales(_tables(spark, root).shop_order_lines)


def retail_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_tables(spark, root).shop_order_lines)


def retail_customer_tax_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_levy(_tables(spark, root).shop_payments)


def retail_credit_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_ratio(_tables(spark, root).shop_payments)


# --------------------------------------------------------------------------
# Sources and outputs
# --------------------------------------------------------------------------

# The joins the shop database runs for the two extracts, read as subqueries.
PAYMENTS_QUERY = ("(SELECT c.customerNumber AS customer_number, UPPER(c.customerName) AS customer_name, "
                  "c.contactFirstName AS contact_first_name, c.contactLastName AS contact_last_name, "
                  "c.phone, c.addressLine1 AS address_line1, c.city, c.state, c.postalCode AS postal_code, "
                  "c.country, c.salesRepEmployeeNumber AS sales_rep_employee_number, "
                  "c.creditLimit AS credit_limit, p.checkNumber AS check_number, "
                  "p.paymentDate AS payment_date, p.amount "
                  "FROM customers c JOIN payments p ON c.customerNumber = p.customerNumber) payments")
ORDER_LINES_QUERY = ("(SELECT o.customerNumber AS customer_number, o.orderNumber AS order_number, "
                     "o.orderDate AS order_date, o.shippedDate AS shipped_date, o.status, o.comments, "
                     "d.quantityOrdered AS quantity_ordered, d.priceEach AS price_each, "
                     "d.orderLineNumber AS order_line_number, d.productCode AS product_code, "
                     "p.productName AS product_name, p.productLine AS product_line, "
                     "p.productScale AS product_scale, p.productVendor AS product_vendor, "
                     "p.productDescription AS product_description, p.quantityInStock AS quantity_in_stock, "
                     "p.buyPrice AS buy_price, p.MSRP AS msrp "
                     "FROM orders o JOIN orderdetails d ON o.orderNumber = d.orderNumber "
                     "JOIN products p ON d.productCode = p.productCode) order_lines")


def read_shop_sources(spark: SparkSession, url: str, properties: dict, lower: int, upper: int,
                      partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """Both extracts from the shop database: the database runs the joins, and
    Spark reads each result in ``partitions`` parallel ranges of customer number."""
    from tidewater.sources.io import read_jdbc_partitioned
    payments = read_jdbc_partitioned(spark, url, PAYMENTS_QUERY, "customer_number", lower, upper,
                                     partitions, properties)
    lines = read_jdbc_partitioned(spark, url, ORDER_LINES_QUERY, "customer_number", lower, upper,
                                  partitions, properties)
    return payments, lines


def export_payment_lines(payments: DataFrame, path: str) -> None:
    """The packed payment lines as a CSV folder with a header, replacing earlier output."""
    payment_export_lines(payments).write.mode("overwrite").options(header=True).csv(path)


def publish_stock_documents(docs: DataFrame, target: str) -> None:
    """Append the documents to a search index (JSON documents without an id)."""
    from tidewater.sources.io import append_documents
    append_documents(docs, target, "json")

# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, for checking
# --------------------------------------------------------------------------

RETAIL_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_code) AS INTEGER) AS rank,
       product_code, product_name, units
FROM (SELECT product_code, max(product_name) AS product_name,
             CAST(sum(quantity_ordered) AS BIGINT) AS units FROM shop_order_lines GROUP BY 1)
ORDER BY units DESC, product_code LIMIT 10
"""

RETAIL_PRODUCT_LINE_SALES_SQL = """
SELECT product_line, strftime(order_date, '%Y-%m') AS month,
       CAST(sum(quantity_ordered * price_each) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity_ordered) AS BIGINT) AS units, count(DISTINCT order_number) AS orders
FROM shop_order_lines GROUP BY ALL
"""

RETAIL_CUSTOMER_TAX_SQL = """
WITH t AS (SELECT customer_number, CAST(sum(amount) AS DECIMAL(38,2)) AS total
           FROM shop_payments GROUP BY 1)
SELECT customer_number, total,
       CAST(0.10 * greatest(least(total, 400000) - 300000, 0)
          + 0.20 * greatest(least(total, 500000) - 400000, 0)
          + 0.30 * greatest(total - 500000, 0) AS DECIMAL(38,3)) AS tax
FROM t
"""

RETAIL_CREDIT_RATIO_SQL = """
WITH t AS (SELECT customer_number, max(customer_name) AS customer_name,
                  CAST(sum(amount) AS DECIMAL(38,2)) AS total, max(credit_limit) AS credit_limit
           FROM shop_payments GROUP BY 1)
SELECT customer_number, customer_name, total, credit_limit,
       CAST(total AS DOUBLE) / CAST(credit_limit AS DOUBLE) AS ratio
FROM t WHERE credit_limit <> 0 AND CAST(total AS DOUBLE) / CAST(credit_limit AS DOUBLE) > 1.0
"""

RETAIL_PAYMENT_EXPORT_SQL = """
SELECT CAST(customer_number AS VARCHAR) || '~' || check_number || '~' || CAST(credit_limit AS VARCHAR)
       || '$' || CAST(amount AS VARCHAR) || '~' || strftime(payment_date, '%Y-%m-%d') AS line
FROM shop_payments
"""

RETAIL_MART_SQL = """
SELECT CAST(p.customer_number AS VARCHAR) AS customernumber, p.customer_name AS customername,
       p.contact_first_name || ' ' || p.contact_last_name AS contactfullname, p.address_line1 AS addressline1,
       p.city, p.state, p.country,
       CASE WHEN regexp_matches(p.phone, '^[0-9]+$') THEN TRY_CAST(p.phone AS BIGINT) END AS phone,
       CAST(p.credit_limit AS FLOAT) AS creditlimit, p.check_number AS checknum,
       CAST(trunc(p.amount) AS INTEGER) AS checkamt, CAST(l.order_number AS VARCHAR) AS ordernumber,
       l.shipped_date AS shippeddate, l.status, l.comments, l.product_code AS productcode,
       l.quantity_ordered AS quantityordered, CAST(l.price_each AS DOUBLE) AS priceeach,
       l.order_line_number AS orderlinenumber, l.product_name AS productname, l.product_line AS productline,
       l.product_scale AS productscale, l.product_vendor AS productvendor,
       l.product_description AS productdescription, l.quantity_in_stock AS quantityinstock,
       CAST(l.buy_price AS DOUBLE) AS buyprice, CAST(l.msrp AS DOUBLE) AS msrp, l.order_date AS orderdate
FROM shop_payments p JOIN shop_order_lines l ON p.customer_number = l.customer_number
"""

RETAIL_STOCK_DOCUMENTS_SQL = """
SELECT CAST(p.customer_number AS VARCHAR) AS customernumber, p.customer_name AS customername, p.city,
       l.quantity_in_stock AS quantityinstock, CAST(l.msrp AS DOUBLE) AS msrp, l.order_date AS orderdate
FROM shop_payments p JOIN shop_order_lines l ON p.customer_number = l.customer_number
"""

RETAIL_CUSTOMER_ACTIVITY_SQL = """
WITH ids AS (SELECT customer_number FROM shop_payments UNION SELECT customer_number FROM shop_order_lines)
SELECT i.customer_number,
       coalesce((SELECT list_sort(list(DISTINCT check_number)) FROM shop_payments p
                 WHERE p.customer_number = i.customer_number AND check_number IS NOT NULL), []) AS checks,
       coalesce((SELECT list_sort(list(DISTINCT order_number)) FROM shop_order_lines l
                 WHERE l.customer_number = i.customer_number AND order_number IS NOT NULL), []) AS orders
FROM ids i
"""

RETAIL_MART_LOAD_SQL = f"WITH mart AS ({RETAIL_MART_SQL}) SELECT * FROM mart UNION ALL SELECT * FROM mart"

RETAIL_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_number, product_code FROM shop_order_lines),
n AS (SELECT product_code, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_code AS product_a, y.product_code AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_code < y.product_code GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_number) FROM b) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.product_code = product_a JOIN n c ON c.product_code = product_b
"""

RETAIL_OPEN_ORDERS_SQL = """
WITH o AS (SELECT customer_number, order_number, min(order_date) AS order_date,
                  CAST(sum(quantity_ordered * price_each) AS DECIMAL(38,2)) AS order_total
           FROM shop_order_lines WHERE status <> 'Cancelled' GROUP BY 1, 2),
paid AS (SELECT customer_number, sum(amount) AS paid FROM shop_payments GROUP BY 1),
s AS (SELECT o.*, greatest(least(order_total, coalesce(paid, 0) - coalesce(sum(order_total) OVER (
        PARTITION BY customer_number ORDER BY order_date, order_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), 0) AS settled
      FROM o LEFT JOIN paid USING (customer_number))
SELECT customer_number, order_number, order_date, order_total, settled, order_total - settled AS open_amount FROM s
"""

_CELL_COLUMNS = ["customer_name", "contact_first_name", "contact_last_name", "phone", "address_line1", "city", "state", "postal_code",
                 "country", "sales_rep_employee_number", "credit_limit", "payment_date", "amount"]

RETAIL_PAYMENT_CELLS_SQL = f"""
UNPIVOT (SELECT customer_number || ':' || check_number AS row_key,
                {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in _CELL_COLUMNS)} FROM shop_payments)
ON {', '.join(_CELL_COLUMNS)} INTO NAME qualifier VALUE value
"""
