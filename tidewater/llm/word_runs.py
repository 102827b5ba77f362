"""Periodic runs of words: passages that repeat themselves without a break.

A run is a stretch of words with a smallest period q that no neighbouring word
extends.  Every run is made of Lyndon words of q words, and each of them is the
longest Lyndon word at its place, in the order of the words or in the reverse order.
Those longest Lyndon words come from the first phase of Baier's suffix sorting, which
groups suffixes by them: two neighbouring Lyndon words of one group are a repeat,
and comparing words to both sides extends it to the whole run.

Runs of ``LEAST`` words and ``TIMES`` periods are wanted.  Each word of such a run stands
in a window of ``WINDOW`` words that the text holds twice, so only stretches of such
windows are sorted; texts without any cost one pass.  Time grows with the length
of a text, however often it repeats itself.

Words are what white space (space, tab, line feed, vertical tab, form feed, carriage
return) separates.  A null text counts as empty and has no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words and periods that a run has at least.
LEAST, TIMES = 24, 3
#: A run of LEAST words or more repeats windows of so many words, a power of two.
WINDOW = 16
#: Words that are tested for repeated windows at once.
GROUP = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For each place the length of the longest Lyndon word there, and a number that equal ones share.

    ``ranks`` are numbers from 0 without gaps.  At first every place is a word of
    its own, grouped by rank.  From the highest group down, each word is
    appended to the lower word before it, which moves to a group right above its
    old one; the more words it takes, the higher.  What is left of the place is final.
    """
    n, top = len(ranks), max(ranks, default=-1)
    group, length = list(ranks), [1] * n
    before = list(range(-1, n - 1))  # where the word before this one starts
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    now = top
    while now >= 0:
        places = [i for i in members[now] if group[i] == now]
        members[now] = []
        grown: dict[tuple[int, int], list[int]] = {}
        k, count = 0, len(places)
        while k < count:
            first = end = places[k]
            size = length[first]
            taken = k
            while k < count and places[k] == end:
                end += size
                k += 1
            left = before[first]
            if end < n:
                before[end] = left
            if left >= 0:
                length[left] += end - first
                grown.setdefault((k - taken, group[left]), []).append(left)
        for (_, old), places in sorted(grown.items(), key=lambda x: -x[0][0]):
            new = len(members)
            members.append(places)
            for i in places:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        now = below[now]
    return length, group


def _equal_words(words: list[int], at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step`` (1 or -1), equal those a period behind."""
    count, width = 0, 4
    while True:  # slices that double while they are equal, then halve
        first = at + count if step > 0 else at - count - width + 1
        shifted = first - step * period
        if min(first, shifted) >= 0 and max(first, shifted) + width <= len(words) \
                and words[first:first + width] == words[shifted:shifted + width]:
            count += width
            width *= 2
        elif width > 1:
            width //= 2
            while width:
                first = at + count if step > 0 else at - count - width + 1
                shifted = first - step * period
                if min(first, shifted) >= 0 and max(first, shifted) + width <= len(words) \
                        and words[first:first + width] == words[shifted:shifted + width]:
                    count += width
                width //= 2
            return count
        else:
            return count


def find_runs(words: list[int], least: int = LEAST, times: int = TIMES) -> list[Run]:
    """All runs of ``words`` (numbers from 0 without gaps) with the given least length and periods.

    ``times`` is 3 at least: then the word that starts the run's second period has
    the same Lyndon word as the first, which is what is looked for.
    """
    found: set[Run] = set()
    top = max(words, default=0)
    for ranks in (words, [top - w for w in words]):
        length, group = lyndon_groups(ranks)
        ends: dict[int, int] = {}  # by period, the end of the last run
        for i, period in enumerate(length):
            then = i + period
            if then < len(words) and group[then] == group[i] and then + period > ends.get(period, 0):
                end = then + period + _equal_words(words, then + period, period, 1)
                start = i - _equal_words(words, i - 1, period, -1)
                ends[period] = end
                if end - start >= max(least, times * period):
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words in windows that come twice or more in their text."""
    windows, width = words.astype(np.uint64) * _MIX + _MIX, 1
    while width < WINDOW:
        windows = (windows ^ (windows >> np.uint64(29))) * _MIX
        windows = windows[:-width] + (windows[width:] ^ (windows[width:] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        width *= 2
    inside = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
    keys = windows[inside] ^ (text[inside].astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = inside[order[np.append(same, False) | np.append(False, same)]] if len(order) else inside
    change = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + WINDOW, minlength=len(words) + 1)
    return np.cumsum(change)[:len(words)] > 0


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, which is given as its words."""
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64)
    out: list[list[Run]] = [[] for _ in texts]
    if len(words) < LEAST:
        return out
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(counts) - counts
    marked = _repeated(words, text)
    cut = np.concatenate([[True], (marked[1:] != marked[:-1]) | (text[1:] != text[:-1]), [True]])
    edges = np.flatnonzero(cut)
    for first, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if marked[first] and end - first >= LEAST:
            _, ranks = np.unique(words[first:end], return_inverse=True)
            shift = first - int(starts[text[first]])
            out[text[first]] += [(start + shift, length, period) for start, length, period in find_runs(ranks.tolist())]
    return out


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that stay when each run keeps its first period only, joined by one space."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    if not runs:
        return b" ".join(words)
    return b" ".join([w for w, g in zip(words, np.cumsum(gone).tolist()) if not g])


def _grouped(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of all texts, some texts at a time."""
    group, held = [], 0
    for text in texts.cast(pa.binary()):
        group.append((text.as_py() or b"").split())
        held += len(group[-1])
        if held >= GROUP:
            yield group
            group, held = [], 0
    yield group


def word_runs(text: Column) -> Column:
    """Struct column of each text: ``runs`` (start, length, period; in words, by start, then
    period) and ``text``, without the repeats."""
    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
    def find_all(texts: pa.Array) -> pa.Array:
        runs, texts_left = [], []
        for group in _grouped(texts):
            for words, found in zip(group, runs_of_texts(group)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts_left.append(collapsed(words, found))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(texts_left, pa.binary()).cast(pa.string())], ["runs", "text"])

    return find_all(text)


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of (doc_id, text): the number of runs, the one with the most periods, and
    digests of all runs and of the text without its repeats.

    Of runs with equally many periods the first counts, then that of the smallest period.
    """
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def more(a: Column, b: Column) -> Column:
        ahead = a["length"] * b["period"] - b["length"] * a["period"]  # exact, unlike a quotient
        return F.when(ahead != 0, -F.signum(ahead)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])) \
            .otherwise(F.signum(a["period"] - b["period"])).cast("int")

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", F.try_element_at(F.array_sort("runs", more), F.lit(1))).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
