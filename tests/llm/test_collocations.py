"""Collocations against counts of all phrases in one place."""

import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import collocations as module
from tidewater.llm.collocations import PhraseCounter, collocations, phrase_counts

SCHEMA = "doc_id bigint, text string, lang string, phrase string"
SOME = ["The red fox, the red fox! A red fox ran", "New York is new. new york\tis  old", "Été a b a b a b a b", None, "", " .;", "a"]


def phrases(rows):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.update((lang or "und", part) for part in zip(*[words[i:] for i in range(k)]))
    return counts, totals


def strongest(rows, least, top):
    counts, totals = phrases(rows)
    inside, out = Counter(), defaultdict(list)
    for (lang, words), n in counts.items():
        if len(words) == 3 and n >= least:
            for part in (words[:2], words[1:]):
                inside[lang, part] = max(inside[lang, part], n)
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least and not (inside[lang, words] and 2 * inside[lang, words] >= a):
            score, _, l, r = min((10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                                  counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            out[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
            for lang, found in out.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("burst, held", [(20_000, 1_000_000), (2, 5)])
def test_equals_counts_in_one_place(spark, monkeypatch, burst, held):
    rows = [(i, SOME[i % len(SOME)], [None, "en", "fr"][i % 3], "x") for i in range(400)]
    rows += rows[:50]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {tuple(r) for r in collocations(docs, top=7).collect()}
    assert got == strongest(rows, 10, 7) and got
    # A task that bursts and spills all the time counts the same.
    monkeypatch.setattr(module, "BURST", burst)
    monkeypatch.setattr(module, "HELD", held)
    counter, sums = PhraseCounter(3), Counter()
    runs = []
    for _, text, _, _ in rows:
        counter.add("en", [(text or "").encode()])
        runs += counter.full()
    runs += counter.rest()
    for run in runs:
        for row in run.to_pylist():
            sums[row["part"]] += sum(memoryview(row["counts"]).cast("q"))
    counts, totals = phrases([(0, t, "en", "") for _, t, _, _ in rows])
    pairs = sum(n for (_, words), n in counts.items() if len(words) == 2)
    assert sum(sums.values()) == 2 * totals["en"] + pairs


def test_runs_leave_a_task_in_small_batches(monkeypatch):
    monkeypatch.setattr(module, "SENT", 100)
    counter = PhraseCounter(50)
    counter.add("en", [" ".join(f"w{i}" for i in range(500)).encode()])
    sizes = [run.nbytes for run in counter.rest()]
    assert len(sizes) > 10 and max(sizes) < sum(sizes) / 10


def test_counts_of_phrases(spark):
    docs = spark.createDataFrame([(1, "b b b b, b b", None, "x")], SCHEMA)
    assert {tuple(r) for r in phrase_counts(docs, 1).collect()} == \
        {("und", "", 6), ("und", "b", 6), ("und", "b b", 4), ("und", "b b b", 2)}


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect() == []
