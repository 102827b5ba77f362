"""Text jobs over a document collection: word counts, vocabulary, longest tokens, long lines.

All tokenising is done with native array functions on whole texts; counting
is a grouped aggregation with map-side combining, so frequent words (the
empty word, stop words) never gather raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_utc
from tidewater.sources.tables import Tables


def text_lines(text: Column) -> Column:
    """Lines of a text split on '\\n'; k newlines give k+1 lines."""
    return F.split(text, "\n", -1)


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on single spaces, as a JVM ``split(" ")`` gives them.

    Empty tokens between or before spaces are words; trailing empty tokens
    are dropped; an empty line yields one empty token.
    """
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every exact word over all documents."""
    lines = docs.select(F.explode(text_lines(F.col(text_col))).alias("line"))
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-cased terms split on runs of space, comma, '!' and '.', with counts."""
    tokens = F.split(F.lower(F.col(text_col)), "[ ,!.]+", -1)
    terms = docs.select(F.explode(F.filter(tokens, lambda t: t != F.lit(""))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def longest_token(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Longest space-separated token of each document and its 0-based position; first wins ties."""
    tokens = F.filter(F.split(F.col(text_col), " +", -1), lambda t: t != F.lit(""))
    d = docs.select("doc_id", tokens.alias("tokens")).where(F.size("tokens") > 0)
    lengths = F.transform("tokens", lambda t: F.length(t))
    d = d.select("doc_id", "tokens", lengths.alias("lengths"))
    pos = F.array_position("lengths", F.array_max("lengths"))
    return d.select(
        "doc_id",
        F.element_at("tokens", pos.cast("int")).alias("token"),
        (pos - 1).cast("int").alias("position"),
        F.array_max("lengths").cast("int").alias("length"),
    )


def long_lines(docs: DataFrame, width: int = 80, text_col: str = "text") -> DataFrame:
    """Lines longer than ``width`` with their 1-based number, length and the document's longest.

    The per-document maximum is computed inside the row from the array of
    line lengths, so no shuffle is needed.
    """
    d = docs.select("doc_id", F.transform(text_lines(F.col(text_col)), lambda l: F.length(l)).alias("lens"))
    d = d.select("doc_id", F.array_max("lens").alias("max_length"),
                 F.posexplode("lens").alias("pos", "length"))
    return d.where(F.col("length") > width).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("length").cast("int").alias("length"), F.col("max_length").cast("int").alias("max_length"),
    )


def _docs(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, root).documents


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_docs(spark, root))


def term_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    return term_frequencies(_docs(spark, root))


def longest_token_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_token(_docs(spark, root))


def long_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return long_lines(_docs(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, for checking
# --------------------------------------------------------------------------

LONG_LINES_SQL = """
WITH l AS (SELECT doc_id, generate_subscripts(string_split(text, chr(10)), 1) AS line_no,
                  unnest(string_split(text, chr(10))) AS line FROM documents),
m AS (SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, CAST(length(line) AS INTEGER) AS length,
             CAST(max(length(line)) OVER (PARTITION BY doc_id) AS INTEGER) AS max_length FROM l)
SELECT * FROM m WHERE length > 80
"""

TERM_FREQUENCIES_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(text), '[ ,!.]+')) AS term FROM documents)
SELECT term, count(*) AS count FROM t WHERE term <> '' GROUP BY term
"""

WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
t AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

LONGEST_TOKEN_SQL = """
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(text, ' +'), lambda x: x <> '') AS tokens
           FROM documents),
l AS (SELECT doc_id, tokens, list_transform(tokens, lambda x: length(x)) AS lens FROM t WHERE len(tokens) > 0)
SELECT doc_id, tokens[list_position(lens, list_max(lens))] AS token,
       CAST(list_position(lens, list_max(lens)) - 1 AS INTEGER) AS position,
       CAST(list_max(lens) AS INTEGER) AS length
FROM l
"""
