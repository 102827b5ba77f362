"""Scanning texts for secrets, with DataFrame functions only.

Three fixed forms are looked for: assignments to names such as ``password`` or
``api_key``, access key ids and long hexadecimal strings.  Other long strings of
letters and digits are candidates: a window slides over each of them, character
counts are updated as one character enters and one leaves, and a string whose
window reaches the Shannon entropy set for its character class is reported too,
unless the allow-list names it as harmless.

Spans are in code points, with the end exclusive.  A null text counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import load

#: kind: (pattern, group whose length counts, its least length), in the order of report.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

#: Strings of 20 characters or more that hold both a letter and a digit.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+")

#: Character class: (what such a string contains, bits of entropy that a window must reach).  The first that
#: fits counts.  The bits are those that 99 of 100 random windows of the class reach; names, paths and
#: titles, whose letters form words, must reach more.
CLASSES = {
    "hexadecimal": (r"^[0-9A-Fa-f-]+$", 2.9),
    "one case": (r"(?<![A-Za-z0-9])(?:(?=[a-z]*+[0-9])(?=[0-9]*+[a-z])[a-z0-9]{20}|(?=[A-Z]*+[0-9])(?=[0-9]*+[A-Z])[A-Z0-9]{20})", 3.34),
    # both cases, and a letter that stands alone between digits or letters of the other case
    "mixed case": (r"^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z]).*?(?:[A-Z0-9][a-z](?![a-z])|[0-9][A-Z](?![a-z]))", 3.64),
    "words": (r"^[A-Za-z0-9+/_=-]+$", 4.0),
}

#: Harmless strings that look random: UUIDs, subresource integrity hashes, placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)(example|sample|dummy|placeholder|redacted|x{8})",
)
WINDOW = 20


def _spans(text: Column, kind: str, nth: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern``, leftmost first and without overlap: structs (start, nth, end, kind, value)."""
    p = F.lit(pattern)
    hits = F.regexp_extract_all(text, p, F.lit(0))
    counted = F.regexp_extract_all(text, p, F.lit(group))
    # What lies between two matches is what splitting at the pattern leaves.
    steps = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("gap"),
                         hits.alias("hit"), counted.alias("counted"))
    none = F.array().cast("array<struct<start:int,nth:int,end:int,kind:string,value:string>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step.getField("gap"))
        end = start + F.length(step.getField("hit"))
        span = F.struct(start.alias("start"), F.lit(nth).alias("nth"), end.alias("end"),
                        F.lit(kind).alias("kind"), step.getField("hit").alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(step.getField("counted")) >= least, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters in a row of an ASCII string."""
    codes = F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), F.ascii)
    # A window of counts c has entropy log2(window) - sum(c * log2(c)) / window.
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    steps = F.zip_with(codes, F.concat(F.array_repeat(F.lit(-1), window), codes),
                       lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    steps = F.filter(steps, lambda s: s["new"].isNotNull())
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0).alias("seen"), F.lit(float("inf")).alias("least"))

    def slide(state: Column, step: Column) -> Column:
        came, went = F.get(state["counts"], step["new"]), F.get(state["counts"], step["old"])
        same = step["new"] == step["old"]
        gain = F.get(weight, came + 1) - F.get(weight, came)
        loss = F.when(step["old"] >= 0, F.get(weight, went) - F.get(weight, went - 1)).otherwise(0.0)
        total = state["sum"] + F.when(same, 0.0).otherwise(gain - loss)
        counts = F.transform(state["counts"], lambda c, i: c + (i == step["new"]).cast("int") - (i == step["old"]).cast("int"))
        seen = state["seen"] + 1
        return F.struct(counts.alias("counts"), total.alias("sum"), seen.alias("seen"),
                        F.when(seen >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    return F.aggregate(steps, start, slide, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def _is_random(value: Column, allowed: tuple[str, ...]) -> Column:
    least = F.lit(float("inf"))
    for pattern, bits in reversed(CLASSES.values()):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    verdict = window_entropy(value) >= least
    for pattern in allowed:
        verdict = F.when(value.rlike(pattern), False).otherwise(verdict)
    return verdict


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(df: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Adds ``base_spans`` (the fixed forms) and ``entropy_spans`` to ``df``: arrays of
    structs (start, nth, end, kind, value), by start.

    Strings that a fixed form covers are not tested for entropy again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = df.withColumn("base_spans", F.array_sort(F.concat(*[
        _spans(text, kind, nth, *form) for nth, (kind, form) in enumerate(FORMS.items())])))

    def covered(s: Column) -> Column:
        return F.exists("base_spans", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))

    candidates = _spans(text, "entropy", len(FORMS), CANDIDATE)
    return found.withColumn("entropy_spans", F.filter(candidates, lambda s: ~covered(s) & _is_random(s["value"], allowed)))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in each document (doc_id, text)."""
    found = scan_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(_written(F.col("base_spans")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base_spans", "entropy_spans"))).alias("spans"),
        F.size("entropy_spans").cast("bigint").alias("n_entropy"))


def scan_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(load(spark, root, "documents").select("doc_id", "text"))
