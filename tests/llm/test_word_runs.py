"""Periodic runs against a comparison of all periods."""

import random

from pyspark.sql import functions as F

from tidewater.llm.word_runs import collapsed, find_runs, lyndon_groups, run_report, runs_of_texts, word_runs


def all_periods(words, least=24, times=3):
    out = []
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            part = words[i:end + q]
            if end > i and length >= max(least, times * q) \
                    and not any(part[p:] == part[:-p] for p in range(1, q)):
                out.append((i, length, q))
            i = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def some_words(draw, parts, longest):
    out = []
    for _ in range(draw.randint(1, parts)):
        passage = [draw.randint(0, draw.choice([1, 2, 20])) for _ in range(draw.randint(1, longest))]
        out += (passage * draw.randint(1, 8))[:draw.randint(1, 60)]
    return out


def test_longest_lyndon_words():
    def longest(words, i):
        return max(j - i for j in range(i + 1, len(words) + 1) if all(words[i:j] < words[k:j] for k in range(i + 1, j)))

    draw = random.Random(1)
    for _ in range(500):
        words = [draw.randint(0, 3) for _ in range(draw.randint(0, 14))]
        words = [sorted(set(words)).index(w) for w in words]
        lengths, groups = lyndon_groups(words)
        assert lengths == [longest(words, i) for i in range(len(words))]
        parts = [tuple(words[i:i + n]) for i, n in enumerate(lengths)]
        assert [[a == b for b in groups] for a in groups] == [[a == b for b in parts] for a in parts]


def test_runs_equal_a_comparison_of_all_periods():
    draw = random.Random(2)
    for _ in range(1000):
        words = some_words(draw, 4, 6)
        ranks = [sorted(set(words)).index(w) for w in words]
        assert find_runs(ranks, 4, 3) == all_periods(words, 4)
        texts = [[b"%d" % w for w in some_words(draw, 8, 12)] for _ in range(3)]
        assert runs_of_texts(texts) == [all_periods(t) for t in texts]


def test_very_long_texts_take_time_in_proportion():
    for words in ([0] * 400_000, [0, 1, 0, 0, 1] * 80_000):
        period = 1 if words[1] == 0 else 5
        assert find_runs(words)[0] == (0, 400_000, period)


def test_report_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "na " * 24, "x"), (4, "na " * 24, "x"), (5, "na  " * 23, "x"),
            (None, "one  two\tthree " * 8 + "four", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in run_report(docs).collect()}
    assert got == {(1, 0, *[None] * 4), (2, 0, *[None] * 4), (3, 0, *[None] * 4), (4, 1, 0, 24, 1, 24_000), (5, 0, *[None] * 4),
                   (None, 1, 0, 24, 3, 8_000)}
    texts = docs.select(word_runs(F.col("text"))["text"]).collect()
    assert sorted(t[0] for t in texts)[:5] == ["", "", "", "na", "na"] and ("one two three four",) in texts
    assert run_report(docs.limit(0)).collect() == []


def test_words_in_two_runs_go_when_either_drops_them():
    words = [b"a"] * 30 + [b"b"] * 30
    assert collapsed(words, runs_of_texts([words])[0]) == b"a b"
