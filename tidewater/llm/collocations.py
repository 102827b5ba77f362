"""Phrase collocations: neighbouring words that come together more often than chance.

Each task counts the phrases of its texts in a HAT-trie: flat containers, each for a
range of first words.  A container that grows past ``BURST`` entries bursts into two at
the first word in its middle, or at the second word once it has one first word only.
When a task holds ``HELD`` entries, it spills its largest containers, which hold whole
subtrees, as sorted runs.  Runs are dealt by the first two words of a phrase, so that
no word is too frequent for one task, and are merged there.

Every place in a text is counted once, with the two words that follow it; the counts of
shorter phrases are sums over a subtree.  All counts are exact.

Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and into words at spaces
and tabs; A to Z count as lower case.  Languages are kept apart.  A null text counts as
empty and a null language as ``und``; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import shuffle_width, stored
from tidewater.sources.tables import load

#: Entries of a container that make it burst, and entries that a task holds before it spills.
BURST, HELD = 40_000, 1_000_000
#: Bytes of text counted at once, and bytes of all texts for each partition of the merge.
CHUNK, MERGED = 2_000_000, 16_000_000
#: Bytes of runs that a task hands over at once.
SENT = 4_000_000

_PLAIN = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b in b"\t " else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bits of a word's number; three of them make the key of a place.
_BITS = 21
_WORD = (1 << _BITS) - 1
#: Numbers of what is no word: the end of a piece, and nothing between two blanks.
_END, _NOTHING = 0, 1

_RUN = "part int, lang string, pairs binary, pair_sizes binary, follow binary, thirds binary, third_sizes binary, counts binary"


def summed(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Two rows: the different keys in ascending order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return np.stack([keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts])


class Trie:
    """Counts of keys, in containers that each hold the keys from one prefix up to the next.

    A container is a pair of arrays, keys and counts: a sixth of what a dictionary takes.
    """

    def __init__(self) -> None:
        self.starts = [0]
        self.containers = [np.zeros((2, 0), np.int64)]

    def add(self, keys: np.ndarray) -> None:
        new = summed(keys, np.ones(len(keys), np.int64))
        ends = [*np.searchsorted(new[0], self.starts[1:]).tolist(), new.shape[1]]
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                self.containers[i] = summed(*np.hstack([self.containers[i], new[:, start:end]]))
        for i in reversed(range(len(self.containers))):
            if self.containers[i].shape[1] > BURST:
                self._burst(i)

    def _burst(self, i: int) -> None:
        keys = self.containers[i][0]
        for shift in (2 * _BITS, _BITS):  # at a first word, else at a second one
            prefixes = keys >> shift
            new = np.flatnonzero(prefixes[1:] != prefixes[:-1]) + 1
            if len(new):
                start = int(prefixes[new[np.abs(new - len(keys) // 2).argmin()]]) << shift
                self.starts.insert(i + 1, start)
                self.containers[i:i + 1] = np.split(self.containers[i], [np.searchsorted(keys, start)], axis=1)
                return

    def entries(self) -> int:
        return sum(c.shape[1] for c in self.containers)

    def cut(self, most: int) -> Trie:
        """Take the largest containers out until ``most`` entries are left."""
        out, left = Trie(), self.entries()
        for i in sorted(range(len(self.containers)), key=lambda i: -self.containers[i].shape[1]):
            if left <= most:
                break
            left -= self.containers[i].shape[1]
            out.containers.append(self.containers[i])
            self.containers[i] = np.zeros((2, 0), np.int64)
        return out


def packed(words: pa.Array) -> tuple[bytes, bytes]:
    """The bytes of all words in a row, and the length of each."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int32)
    start = int(np.frombuffer(words.buffers()[1], np.int32)[words.offset]) if len(words) else 0
    return bytes(memoryview(words.buffers()[2] or b"")[start:start + int(sizes.sum())]), sizes.tobytes()


def unpacked(data: pa.ChunkedArray, sizes: pa.ChunkedArray) -> pa.Array:
    """The words of all rows that ``packed`` made."""
    ends = np.cumsum(np.frombuffer(b"".join(sizes.to_pylist()), np.int32), dtype=np.int64)
    buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(b"".join(data.to_pylist()))]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)


class PhraseCounter:
    """The counts of one task, by language."""

    def __init__(self, parts: int):
        self.parts = parts
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {b"\n": _END, b"": _NOTHING}
        self.tries: dict[str, Trie] = {}
        self.singles: dict[str, np.ndarray] = {}

    def add(self, lang: str, texts: list[bytes]) -> None:
        """Count each word with the two that follow it in its piece."""
        numbers = self.numbers
        words = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        for word in set(words).difference(numbers):
            numbers[word] = len(numbers)
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        ids = np.concatenate([ids[ids != _NOTHING], [_END, _END]])
        seen = np.bincount(ids, minlength=len(numbers))
        seen[_END] = 0
        before = self.singles.get(lang, seen[:0])
        seen[:len(before)] += before
        self.singles[lang] = seen
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        keys = (first << 2 * _BITS | second << _BITS | third)[(first != _END) & (second != _END)]
        self.tries.setdefault(lang, Trie()).add(keys)

    def full(self) -> Iterator[pa.RecordBatch]:
        """Runs of the largest subtrees, if the task holds too much."""
        if len(self.numbers) > min(HELD, _WORD // 2):
            yield from self.rest()
        elif (held := sum(t.entries() for t in self.tries.values())) > HELD:
            yield from self._runs({lang: trie.cut(trie.entries() * HELD // (2 * held)) for lang, trie in self.tries.items()}, {})

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Runs of all that is left."""
        if self.singles:
            yield from self._runs(self.tries, self.singles)
        self.forget()

    def _runs(self, tries: dict[str, Trie], singles: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """A row for each language and partition: pairs in ascending order, and what follows each."""
        words = pa.array(self.numbers, pa.binary())
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        spread = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(words))
        rows, held = [], 0
        for lang, trie in sorted(tries.items()):
            keys, counts = map(list, zip(*trie.containers))
            if lang in singles:  # single words, and the number of all words as the word of no letters
                some = np.flatnonzero(singles[lang])
                keys.append(np.append(some, _NOTHING) << 2 * _BITS)
                counts += [singles[lang][some], singles[lang].sum(keepdims=True)]
            key, count = np.concatenate(keys), np.concatenate(counts)
            if not len(key):
                continue
            first, second, third = key >> 2 * _BITS, key >> _BITS & _WORD, key & _WORD
            part = ((spread[first] * np.uint64(0x9E3779B97F4A7C15) + spread[second]) >> np.uint64(20)) % np.uint64(self.parts)
            by = np.lexsort((rank[first] << 2 * _BITS | rank[second] << _BITS | rank[third], part))
            key, count, part = key[by], count[by], part[by].astype(np.int64)
            heads = np.flatnonzero(np.append(True, key[1:] >> _BITS != key[:-1] >> _BITS))
            sizes = np.diff(np.append(heads, len(key))).astype(np.int32)
            first, second = words.take(pa.array(key[heads] >> 2 * _BITS)), key[heads] >> _BITS & _WORD
            alone = pa.array(second == _END)
            pairs = pc.if_else(alone, first, pc.binary_join_element_wise(first, words.take(pa.array(second)), b" "))
            thirds = words.take(pa.array(np.where(key & _WORD == _END, _NOTHING, key & _WORD)))
            cuts = np.flatnonzero(np.append(True, part[heads][1:] != part[heads][:-1])).tolist()
            for i, j in zip(cuts, [*cuts[1:], len(heads)]):
                start, end = int(heads[i]), int(heads[j - 1] + sizes[j - 1])
                rows.append((int(part[start]), lang, *packed(pairs[i:j]), sizes[i:j].tobytes(),
                             *packed(thirds[start:end]), count[start:end].tobytes()))
                held += sum(map(len, rows[-1][2:]))
                if held >= SENT:
                    yield _run_batch(rows)
                    rows, held = [], 0
        if rows:
            yield _run_batch(rows)


def _run_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.string(), *[pa.binary()] * 6)
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [f.split()[0] for f in _RUN.split(", ")])


def _counted(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    counter = PhraseCounter(parts)
    waiting: dict[str, list[bytes]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            waiting.setdefault(lang, []).append(text := text.as_py())
            held += len(text)
            if held >= CHUNK:
                for name, texts in waiting.items():
                    counter.add(name, texts)
                waiting, held = {}, 0
                yield from counter.full()
    for name, texts in waiting.items():
        counter.add(name, texts)
    yield from counter.rest()


def _merged(runs: pa.Table, least: int) -> pa.Table:
    """Phrases of one language and partition with their counts, from all runs."""
    pairs = unpacked(runs["pairs"], runs["pair_sizes"]).dictionary_encode()
    thirds = unpacked(runs["thirds"], runs["third_sizes"]).dictionary_encode()
    sizes, counts = (np.frombuffer(b"".join(runs[c].to_pylist()), t) for c, t in (("follow", np.int32), ("counts", np.int64)))
    rank = np.empty(len(pairs.dictionary), np.int64)
    rank[pc.sort_indices(pairs.dictionary).to_numpy()] = np.arange(len(rank))
    pair = np.repeat(pairs.indices.to_numpy(), sizes)
    key = rank[pair] * len(thirds.dictionary) + thirds.indices.to_numpy()
    order = np.argsort(key, kind="stable")  # merges the runs, which are in order
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    total = np.add.reduceat(counts[order], starts)
    pair, third = pair[order][starts], thirds.indices.to_numpy()[order][starts]
    shorter = np.zeros(len(rank), np.int64)
    np.add.at(shorter, pair, total)
    often = np.flatnonzero(shorter >= least)
    ends = pc.binary_length(thirds.dictionary).to_numpy() == 0
    longer = (total >= least) & ~ends[third]
    lang = runs["lang"][0].as_py()
    phrases = pa.concat_arrays([pairs.dictionary.take(pa.array(often)), pc.binary_join_element_wise(
        pairs.dictionary.take(pa.array(pair[longer])), thirds.dictionary.take(pa.array(third[longer])), pa.scalar(b" ", pa.large_binary()))])
    return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": phrases.cast(pa.string()),
                     "f": np.concatenate([shorter[often], total[longer]])})


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """(lang, phrase, f): how often each phrase of 1 to 3 words comes, if ``least`` times or more.

    The empty phrase stands for the number of all words and is left out with fewer than ``least``.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = max(shuffle_width(docs.sparkSession), size // MERGED)
    return rows.mapInArrow(lambda batches: _counted(batches, parts), _RUN) \
        .groupBy("part", "lang").applyInArrow(lambda runs: _merged(runs, least), "lang string, phrase string, f bigint")


def _words(first: int, count: int) -> Column:
    """Some words of the phrase in ``words``."""
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, least: int = 10, held_by: int = 50, top: int = 2000) -> DataFrame:
    """The strongest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the count of the phrase, ``l`` and ``r`` those of its two parts where it is
    cut, ``n`` that of all words.  The score is the square of ``a`` by ``l`` times ``r``, in
    millionths; a phrase counts by its weakest cut.  A phrase is left out when a longer
    one holds at least ``held_by`` percent of its places.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), cut.alias("k"), "words") \
        .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                F.expr("array_join(slice(words, k + 1, 3), ' ')").alias("right"))
    parts = counts.select("lang", F.col("phrase").alias("part"), "f")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "f": name}), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    scored = cuts.withColumn("a2", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("lr", l * r) \
        .withColumn("score", F.expr("a2 div lr"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = phrases.where(F.size("words") == 3) \
        .select("lang", F.col("f").alias("longer"), F.explode(F.array(_words(1, 2), _words(2, 2))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left") \
        .where(F.coalesce(F.col("longer") * 100 < F.col("a") * held_by, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(load(spark, root, "documents").select("lang", "text"))
