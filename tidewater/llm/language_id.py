"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams, of one to four
characters, that both contain (a blended-spectrum presence kernel, scaled to 1
for equal texts).  The kernel is approximated by its values against a set of
landmark texts (the Nystrom method), and one kernel ridge regression per language
separates it from the others.  Since the kernel is a dot product of presence
vectors, landmarks and regressions fold into one matrix, and a batch of texts is
scored by one matrix product.

The model is fitted on a bounded sample: ``PER_LANGUAGE`` labelled texts of every
language at most, drawn by a hash of the id.  Every whole text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import load

#: Labelled texts of one language that the model is fitted on, and those that serve as landmarks.
PER_LANGUAGE, LANDMARKS = 150, 50
#: n-grams are told apart by a hash of this many bits.
BITS = 16
UNDETERMINED = "und"

#: Characters of a piece; a longer text is scored in pieces of equal length, as it would fill the n-grams.
PIECE = 20_000
_BLOCK = 64


def presence(texts: list[str]) -> np.ndarray:
    """A row per text that marks the n-grams it contains, scaled to length 1."""
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(out, texts):
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        chars[(chars < 128) & ((chars < 97) | (chars > 122))] = 32
        gram = np.zeros(len(chars), np.uint64)
        for n in range(1, 5):
            gram = gram[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(n)
            row[(gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)] = 1
        row /= np.sqrt(np.count_nonzero(row))
    return out


@dataclass
class LanguageModel:
    """``weights`` maps presence vectors to one score for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how well it fits, from 0 to 1."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        pieces = [(i, n, -(-len(texts[i]) // PIECE)) for i in known for n in range(-(-len(texts[i]) // PIECE))]
        fits = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(pieces), _BLOCK):
            block = pieces[at:at + _BLOCK]
            parts = [texts[i][len(texts[i]) * n // count:len(texts[i]) * (n + 1) // count] for i, n, count in block]
            weight = np.array([1 / count for _, _, count in block])
            np.add.at(fits, [i for i, _, _ in block], (presence(parts) @ self.weights) * weight[:, None])
        for i in known:
            best = fits[i].argmax()
            names[i], scores[i] = self.languages[best], float(min(max(fits[i, best], 0.0), 1.0))
        return names, scores


def fit_model(texts: list[str], langs: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2) -> LanguageModel:
    """Fit one ridge regression per language on kernel values against the landmarks."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    seen: dict[str, int] = {}
    marks = []
    for text, lang in zip(texts, langs):
        seen[lang] = seen.get(lang, 0) + 1
        if seen[lang] <= landmarks:
            marks.append(text)
    anchors = presence(marks)
    kernel = np.concatenate([presence(texts[i:i + _BLOCK]) @ anchors.T for i in range(0, len(texts), _BLOCK)])
    values, vectors = np.linalg.eigh((anchors @ anchors.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ root
    wanted = np.array([[lang == name for name in languages] for lang in langs], np.float64)
    balance = 1 / wanted.sum(axis=0)[wanted.argmax(axis=1)]  # every language counts alike
    gram = features.T @ (features * balance[:, None]) + ridge / len(marks) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (wanted * balance[:, None]))
    return LanguageModel(languages, (anchors.T @ (root @ solved)).astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, of any script; false for a null text."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(df: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``df`` (doc_id, text, lang), leaving out null ids and held-out documents.

    Only texts with a letter are drawn, one for each id and language.  The few
    texts drawn are then fetched and fitted on the driver.
    """
    usable = df.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
                      & has_letter(F.col("text"))).select("doc_id", "lang", "text", F.xxhash64("text").alias("digest"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = usable.groupBy("lang", "doc_id").agg(F.min("digest").alias("digest")).withColumn("part", F.pmod(order[0], F.lit(16)))
    for by in (["lang", "part"], ["lang"]):  # so that few ids of a frequent language meet in one task
        drawn = drawn.withColumn("nth", F.row_number().over(Window.partitionBy(*by).orderBy(*order))) \
            .where(F.col("nth") <= per_language).drop("nth")
    drawn = drawn.drop("part")
    # at most per_language ids of each language, so small enough to send to every task
    rows = usable.join(F.broadcast(drawn), ["lang", "doc_id", "digest"], "left_semi") \
        .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("doc_id", "text", "lang").collect()
    rows = sorted((r for r in rows if any(map(str.isalpha, r["text"]))), key=tuple)
    return fit_model([r["text"] for r in rows], [r["lang"] for r in rows])


def predicted(model: LanguageModel, text: Column) -> Column:
    """Struct column (lang, score) for each text; ``und`` and 0 when it has no letter."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predicted(learn(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
