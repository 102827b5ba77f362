"""Byte-level BPE encoding by speculation and verification, and decoding.

A word is first cut greedily into the longest tokens of the vocabulary.  Such a
cut is what BPE merging gives exactly when every two adjacent tokens stay apart
as BPE merges the two alone.  All adjacent pairs of a batch of words are tested
at once against a table of such verdicts; only words with a failing pair go
through merging itself.  The token ids equal those of the ``tokenizers`` library
for the same vocabulary file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import load

#: How a byte-level vocabulary splits a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose tokens a task remembers before it starts over, and words that it tests at once.
REMEMBERED, GROUP = 400_000, 50_000

#: Texts whose tokens leave a task together.
ROWS = 1_000


def byte_of_char() -> dict[str, int]:
    """Vocabulary files write bytes as characters: visible Latin-1 characters stand
    for themselves, the other bytes, in order, for the characters from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``values``, of the given lengths."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


class Ragged:
    """Rows of different lengths in one array, gathered by number."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        self.starts = np.cumsum(lengths) - lengths

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        starts = np.cumsum(lengths) - lengths + len(self.values)
        self.values = np.concatenate([self.values, values])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.concatenate([self.starts, starts])

    def rows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the rows ``which``, one after the other, and their lengths."""
        lengths = self.lengths[which]
        first = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(self.starts[which] - first, lengths)
        return self.values[at], lengths


class Codec:
    """Encodes and decodes texts with the vocabulary of one tokenizer file (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        as_byte = byte_of_char()

        def raw(token: str) -> bytes:
            return bytes(as_byte[c] for c in token)

        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.reach: dict[bytes, int] = {}  # length of the longest token that starts with five given bytes
        for token in self.ids:
            if len(token) > 4:
                self.reach[token[:5]] = max(len(token), self.reach.get(token[:5], 0))
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []  # by rank, the token that the merge makes
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            self.ranks[self.ids[left], self.ids[right]] = rank
            self.made.append(self.ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*self.ids.values(), *self.special.values()])
        self.bytes = [b""] * self.size
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(WORDS)
        self.apart: dict[int, bool] = {}  # left * size + right: do the two stay apart
        lengths = np.fromiter(map(len, self.bytes), np.int64, self.size)
        self.spelled = Ragged(np.frombuffer(b"".join(self.bytes), np.uint8), lengths)
        self.forget()

    def forget(self) -> None:
        """Start over with the tokens of no word but the special ones."""
        self.known = {token: i for i, token in enumerate(self.special)}
        self.tokens = Ragged(np.fromiter(self.special.values(), np.int32), np.ones(len(self.special), np.int64))

    def merged(self, word: bytes) -> list[int]:
        """Exact BPE: merge the pair of lowest rank, the leftmost first, until none is left."""
        rank, parts = self.ranks.get, list(map(self.single.__getitem__, word))
        count = len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        waiting = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            best, i = heappop(waiting)
            right = after[i]
            if right >= count or rank((parts[i], parts[right])) != best:
                continue  # one of the two has been merged since
            parts[i], parts[right] = self.made[best], -1
            after[i] = following = after[right]
            after[right] = count
            if following < count:
                before[following] = i
                if (r := rank((parts[i], parts[following]))) is not None:
                    heappush(waiting, (r, i))
            if (left := before[i]) >= 0 and (r := rank((parts[left], parts[i]))) is not None:
                heappush(waiting, (r, left))
        return [p for p in parts if p >= 0]

    def longest_match(self, word: bytes) -> list[int]:
        """Cut the word greedily into the longest tokens."""
        ids, reach, out, at, end = self.ids.get, self.reach.get, [], 0, len(word)
        while at < end:
            to = min(end, at + reach(word[at:at + 5], 4))
            while (token := ids(word[at:to])) is None:
                to -= 1
            out.append(token)
            at = to
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Find the tokens of words not seen yet: speculate, test all pairs, mend failures."""
        words = list(words)
        raw = [w.encode("utf-8", "replace") for w in words]
        cuts = [self.longest_match(w) for w in raw]
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        flat = np.fromiter(chain.from_iterable(cuts), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(cuts)), lengths)
        # A word of one token is tested as the pair (token, nothing).
        follows = np.append(owner[1:] == owner[:-1], False)
        tested = follows | (lengths[owner] == 1)
        right = np.where(follows, np.append(flat[1:], 0), self.size)
        pairs, which = np.unique(flat[tested] * (self.size + 1) + right[tested], return_inverse=True)
        verdicts = np.fromiter(map(self._stay_apart, pairs.tolist()), bool, len(pairs))
        failing = np.unique(owner[tested][~verdicts[which]])
        for i in failing.tolist():
            cuts[i] = self.merged(raw[i])
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.tokens.extend(np.fromiter(chain.from_iterable(cuts), np.int32, int(lengths.sum())), lengths)

    def _stay_apart(self, pair: int) -> bool:
        verdict = self.apart.get(pair)
        if verdict is None:
            left, right = divmod(pair, self.size + 1)
            two = [left] if right == self.size else [left, right]
            verdict = self.apart[pair] = self.merged(b"".join(self.bytes[t] for t in two)) == two
        return verdict

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and how many each text has (none if null or empty)."""
        out, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        group: list[list[str]] = []
        held = 0
        for i, text in enumerate(texts):
            group.append(self.words(text or ""))
            held += len(group[-1])
            if held >= GROUP or i == len(texts) - 1:
                if len(self.known) > REMEMBERED:
                    self.forget()
                self.learn(set().union(*group).difference(self.known))
                words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(group)), np.int64, held)
                ids, lengths = self.tokens.rows(words)
                out.append(ids)
                counts.append(sums(lengths, np.fromiter(map(len, group), np.int64, len(group))))
                group, held = [], 0
        return np.concatenate(out), np.concatenate(counts)

    def words(self, text: str) -> list[str]:
        """The words that BPE encodes one by one; special tokens stay whole."""
        if not self.split or not self.split.search(text):
            return self.pattern.findall(text)
        return [w for piece in self.split.split(text)
                for w in ([piece] if piece in self.special else self.pattern.findall(piece))]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each row of ids; bytes that form no character become U+FFFD."""
        out: list[str] = []
        ends = np.cumsum(counts)
        at = start = 0
        while at < len(counts):  # some rows at a time, to keep the arrays small
            to = max(at + 1, int(np.searchsorted(ends, start + GROUP, "right")))
            spelled, lengths = self.spelled.rows(ids[start:ends[to - 1]])
            cuts = np.cumsum(sums(lengths, counts[at:to])).tolist()
            raw = spelled.tobytes()
            out += [raw[i:j].decode("utf-8", "replace") for i, j in zip([0, *cuts], cuts)]
            at, start = to, int(ends[to - 1])
        return out


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    """One codec per worker and vocabulary: it keeps what it has learned between batches."""
    return Codec(vocabulary)


def encoded(vocabulary: str, text: Column) -> Column:
    """Array of token ids of each text, for the JSON text of a tokenizer file."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = _codec(vocabulary).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))

    # Marked so that a plan which uses the ids twice doesn't encode twice.
    return encode.asNondeterministic()(text)


def decoded(vocabulary: str, ids: Column) -> Column:
    """Text of each array of token ids; empty for null."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(_codec(vocabulary).decode(rows.flatten().to_numpy(), counts), pa.string())

    return decode(ids)


def there_and_back(vocabulary: str, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Token ids of texts and what they decode to, some texts at a time, to keep the arrays small."""
    codec = _codec(vocabulary)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            ids, counts = codec.encode(batch.slice(start, ROWS).to_pylist())
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(codec.decode(ids, counts), pa.string())],
                ["ids", "back"])


def round_trip(vocabulary: str, text: Column) -> Column:
    """Struct column of the token ids of each text, ``ids``, and what they decode to, ``back``."""
    @F.arrow_udf("ids array<int>, back string")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return there_and_back(vocabulary, batches)

    return coded(text)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default ``byte_bpe_50k.json`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of each document, after their number and the digests of them and of the decoded text."""
    coded = docs.select("doc_id", round_trip(vocabulary, F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("back", 256).alias("decoded_sha256"), "ids")


def tokenize_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return tokenized(load(spark, root, "documents").select("doc_id", "text"), read_vocabulary()).drop("ids")
