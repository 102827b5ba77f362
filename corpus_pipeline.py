"""From raw documents to the tokens of a training mix.

Each stage takes all documents that the one before it kept.  ``STAGES`` lists
them in order as (name, function); a function takes the session, the documents
and the folder that holds the other tables.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, exact_dedup, language_id, mixing, ngram_join
from tidewater.llm.storage import intermediates_removed
from tidewater.session import new_work_dir
from tidewater.sources.tables import load


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text shows no language: null, empty or without a letter."""
    model = language_id.learn(docs)
    if not model.languages:  # no label to learn from: every text would be undetermined
        return docs.where(language_id.has_letter(F.col("text")))
    return docs.where(language_id.predicted(model, F.col("text"))["lang"] != language_id.UNDETERMINED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return ngram_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights; a document drawn twice comes twice."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the mix, with their number and digests."""
    return bpe.tokenized(docs, bpe.read_vocabulary())


STAGES = [
    ("language", keep_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing each result once.

    What a stage leaves behind is deleted when its result stands, and a result when the
    next one does, so that only the last stays.
    """
    docs, before = load(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus-pipeline")
        with intermediates_removed(spark) as folders:
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
            folders += before
        docs, before = spark.read.schema(result.schema).parquet(path), [path]
    return docs
