"""Very long texts, unfinished licence expressions and shares of the mix that are hard to meet."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tidewater.llm import bpe, html_extraction, language_id, licenses, mixing, syncmers


def test_any_sequence_of_licence_words_is_read():
    draw = random.Random(4)
    for _ in range(20_000):
        text = " ".join(draw.choice(["MIT", "GPL-2.0+", "and", "or", "with", "(", ")"]) for _ in range(draw.randint(0, 9)))
        labels, value = licenses.evaluate(text)
        assert labels <= {"mit", "gpl-2"} and 0 <= value <= 1
    for unfinished in ("MIT OR (", "MIT WITH (", "(MIT AND (", "((", "MIT AND (MIT OR ("):
        assert licenses.scan(f"SPDX-License-Identifier: {unfinished}")[5] in ("mit", "")
    assert licenses.evaluate("(MIT OR GPL-2.0) AND Apache-2.0") == ({"mit", "gpl-2", "apache-2"}, 1.0)


@pytest.mark.parametrize("work", [
    lambda n: html_extraction.main_text("<a " * n), lambda n: html_extraction.main_text('<a "' * n + ">"),
    lambda n: html_extraction.main_text("<div>" * n + "</i>" * n), lambda n: html_extraction.main_text("<span>" * n + "<hr>" * n),
    lambda n: licenses.scan("cc by nc " * n),
    lambda n: bpe.Codec(bpe.read_vocabulary()).encode(["".join(random.Random(1).choices("abcdefgh", k=n))]),
    lambda n: syncmers.fingerprint("some words " * n),
], ids=["open tags", "open quotes", "stray ends", "blocks in spans", "notices", "one word", "anchors"])
def test_long_texts_take_time_in_proportion(work):
    began = time.monotonic()
    work(150_000)
    assert time.monotonic() - began < 20  # in the square of the length this would take minutes


def test_language_of_long_texts_and_of_texts_without_letters():
    words = {"en": "the house of my father stands near the old river", "es": "la casa de mi padre queda cerca del viejo puente"}
    model = language_id.fit_model([w for w in words.values() for _ in range(3)], [lang for lang in words for _ in range(3)])
    draw = random.Random(5)
    noise = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20_000))
    names, scores = model.predict(["½ ²", "12", None, f"{words['en']} " * 12_000 + noise, words["es"]])
    assert names == ["und", "und", "und", "en", "es"] and scores[0] == 0


def test_lists_inside_an_article_stay_on_many_pages(spark):
    salt = "<article><p>Soup {}</p><ul><li>Salt</li><li>Flour</li></ul><table><tr><td>1<td>2</table><div>Serve hot</div></article>"
    rows = [(i, "http://h.example/x", salt.format(i) + "<div><p>Menu</div>") for i in range(12)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_articles(df).collect()}
    assert got == {i: f"Soup {i} Salt Flour 1 2 Serve hot" for i in range(12)}


def test_long_documents_still_meet_their_target(spark):
    # Two documents hold most of the source's words, so one that doesn't fit comes early in many draws.
    sizes = [4000, 4000] + [7, 11, 13, 20] * 100
    rows = [(i, "a " * n, source) for source in "xy" for i, n in enumerate(sizes)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(6):
        plan = mixing.mix_plan(df, seed=seed).groupBy("doc.source").agg(
            F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target")).collect()
        assert all(abs(r.taken - r.target) <= 400 for r in plan), (seed, plan)
