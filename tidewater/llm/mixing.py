"""Mixing document sources to target weights.

Every source gets a budget of words.  A source smaller than its budget is taken
whole as often as it fits (complete epochs); the rest of the budget goes to
documents drawn without replacement by Efraimidis-Spirakis sampling: document i
gets the key E_i / w_i, with E_i exponential and w_i its quality weight, and
documents are taken in the order of their keys until one doesn't fit the
budget any more.  If much of the budget is open then, that document is passed over and
the draw goes on among those that fit, up to ``STRETCHES`` times; the last open words go
to the document nearest to them in size.

No source is sorted in one task.  The keys of a source are dealt into narrow
bins, the bins' sizes are summed, and only the documents of the one bin in which
the budget ends are put in order.  What remains is a few stretches of keys for each source, whose
documents are drawn.  The draw depends on a document's id, its text and the seed alone, so
reruns agree, and rows that repeat both are drawn together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.sources.tables import load

#: Bins for each factor of e between keys.  As the bins widen with the keys, one holds at most about
#: 1 / (e * BINS) of a source, whatever its weights.
BINS = 2048
#: How often the draw of a source goes on behind a document that doesn't fit, while more than this share is open.
STRETCHES, OPEN = 6, 0.005


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("bigint")


def cyclic_weights(totals: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights that repeat over the sources in code point order, null last."""
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pick = F.element_at(F.array(*map(F.lit, cycle)), (nth % len(cycle) + 1).cast("int"))
    return totals.withColumn("weight", pick)


def targets(weighted: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the sum of all sizes by weight, with no target above ``most`` times its source.

    ``weighted`` has a row per source: source, source_size, weight (above 0).
    In the order of size by weight the sources that reach their limit come
    first.  One is at its limit when the share that the earlier ones leave
    would carry it there; the others divide what is left.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= limit)
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # later ones see less left
    return levelled.withColumn("target", F.when(F.col("full"), limit).otherwise(shared * F.col("weight"))) \
        .drop("level", "full")


def _draw_key(doc_id: Column, text: Column, quality: Column, seed: int) -> Column:
    """E / w, above 0.  Low weights give large keys, which stay as far apart in proportion as others."""
    bits = F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 12)
    uniform = (bits.cast("double") + 0.5) / float(1 << 52)  # exact, so never 0 or 1
    return -F.log(uniform) / quality


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _stretch(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """Draws on in each source of ``wanted`` (source, target, gap, above, most).

    Only documents with keys after ``above`` and up to ``most`` words count.  Adds
    ``upto``, the last key before one that doesn't fit the gap, and takes the words
    drawn from ``gap``.
    """
    w = wanted.select(F.col("source").alias("w_source"), "gap", "above", "most")
    fitting = sized.join(w, _same("source", "w_source")).where("key > above and size <= most") \
        .withColumn("bin", F.floor(F.log("key") * BINS))
    bins = fitting.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.max("key").alias("last"), F.first("gap").alias("gap"))
    upto = Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumn("before", F.sum("bin_size").over(upto) - F.col("bin_size"))
    # The bins that fit as a whole; the draw ends in the one after them.
    whole = bins.where("before + bin_size <= gap").groupBy("source").agg(F.max("last").alias("whole"), F.sum("bin_size").alias("filled")) \
        .withColumnRenamed("source", "f_source")
    edge = bins.where("before <= gap and before + bin_size > gap").select(F.col("source").alias("e_source"), F.col("bin").alias("e_bin"), "before")
    drawn = F.sum("size").over(Window.partitionBy("source").orderBy("key", "size"))
    inside = fitting.join(edge, _same("source", "e_source") & (F.col("bin") == F.col("e_bin"))) \
        .withColumn("sum", F.col("before") + drawn).where("sum <= gap") \
        .groupBy("source").agg(F.max("key").alias("inside"), F.max("sum").alias("sum")).withColumnRenamed("source", "i_source")
    ends = wanted.join(whole, _same("source", "f_source"), "left").join(inside, _same("source", "i_source"), "left")
    return ends.select("source", "target", "above", "most", F.coalesce("inside", "whole", "above").alias("upto"),
                       (F.col("gap") - F.coalesce("sum", "filled", F.lit(0))).alias("gap"))


def _drawn(key: str = "key", size: str = "size") -> Column:
    """Whether a document lies in one of its source's ``stretches``."""
    return F.coalesce(F.exists("stretches", lambda s: (F.col(key) > s["above"]) & (F.col(key) <= s["upto"]) & (F.col(size) <= s["most"])), F.lit(False))


def _draw(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Adds to each source's budget the ``stretches`` of keys drawn and the key of one more
    document, ``filler``; both null where complete epochs fill the budget."""
    wanted = budgets.where("rest > 0").select("source", "target", F.col("rest").alias("gap"), F.lit(0.0).alias("above"), F.lit(1 << 62).alias("most"))
    found = []
    while len(found) < STRETCHES and (not found or wanted.limit(1).count()):
        found.append(stored(_stretch(sized, wanted), "mixing-stretch"))
        wanted = found[-1].where(F.col("gap") > F.col("target") * OPEN) \
            .select("source", "target", "gap", F.col("upto").alias("above"), F.floor("gap").alias("most"))
    every = reduce(DataFrame.unionByName, found).groupBy("source").agg(
        F.collect_list(F.struct("above", "upto", "most")).alias("stretches"), F.min("gap").alias("gap")).withColumnRenamed("source", "d_source")
    # What is left open goes to the document nearest to it in size, if that brings the source nearer to its target.
    off = F.abs(F.col("size") - F.col("gap"))
    fill = sized.join(every, _same("source", "d_source")).where((off < F.col("gap")) & ~_drawn()) \
        .groupBy("source").agg(F.min(F.struct(off.alias("off"), "key"))["key"].alias("filler")).withColumnRenamed("source", "f_source")
    return budgets.join(every, _same("source", "d_source"), "left").join(fill, _same("source", "f_source"), "left") \
        .drop("d_source", "f_source", "gap")


def text_quality(text: Column) -> Column:
    """Sampling weight of a text: the square of its share of letters and white space, 0.05 at least."""
    other = F.regexp_count(text, F.lit(r"[^\p{L}\s]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.pow(1 - other, F.lit(2.0)), F.lit(0.05)), F.lit(0.05))


def mix_plan(df: DataFrame, weigh=cyclic_weights, quality=text_quality,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 17) -> DataFrame:
    """Every row of ``df`` as the struct ``doc`` with size, source_size, target and
    ``times``: how often the mix takes it (0 to 3).

    ``weigh`` adds the column ``weight`` to a table of (source, source_size);
    ``quality`` gives the sampling weight, above 0, of a text column.  A null text
    has size 0; a null source is a source of its own.  Texts never leave the task
    that reads them: only keys and sizes are shuffled.
    """
    doc_id, text = F.col(id_col), F.col(text_col)
    rows = df.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                     _draw_key(doc_id, text, quality(text), seed).alias("key"), word_count(text).alias("size"))
    sized = stored(rows.select("source", "key", "size"), "mixing")
    budgets = targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    budgets = budgets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)) \
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = stored(_draw(sized, budgets), "mixing-plan").withColumnRenamed("source", "p_source")
    times = F.col("epochs") + (_drawn() | F.col("key").eqNullSafe(F.col("filler"))).cast("int")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("p_source"))) \
        .select("doc", "size", "source_size", "target", times.cast("int").alias("times"))


def mixed(df: DataFrame, **options) -> DataFrame:
    """The rows of the mix, with the columns of ``df``; a row taken n times comes n times."""
    plan = mix_plan(df, **options).where("times > 0")
    return plan.withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = load(spark, root, "documents").select("doc_id", "text", "source")
    return mix_plan(docs).select("doc.doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("times")).alias("taken"))
