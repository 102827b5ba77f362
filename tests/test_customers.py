"""Customer exchange and profession words on small made-up customer files."""

from pyspark.sql import functions as F

from tidewater.plans import customers

LINES = "file_name string, line_no bigint, value string"


def test_no_customers_give_empty_reports(spark, scratch):
    lines = spark.createDataFrame([], LINES)
    assert customers.exchange(spark, customers.export_rows(lines), scratch).count() == 0
    assert customers.profession_words(lines).count() == 0


def test_profession_words(spark):
    lines = spark.createDataFrame([(f"custs/{i}", i, f"{i},a,b,{age},{job}") for i, (age, job) in enumerate(
        [(20, "Café chef"), (31, "Chef"), (31, "chef"), (35, "CHEF"), ("?", "chef"), ("?", "vet"), (50, "")])], LINES)
    got = customers.profession_words(lines).orderBy(F.col("word")).collect()
    assert [tuple(r) for r in got] == [("CAFE", 1, 0), ("CHEF", 5, 11), ("VET", 1, None)]
