"""Near duplicates by the Jaccard similarity of word n-grams (shingles).

Two texts link when they share at least ``PERCENT`` of the distinct shingles that
either has.  The join is exact and runs in four steps.

1. Texts with equal shingle sets form one class; from here on a class counts once.
2. A set that links to another shares at least ``PERCENT`` of its own shingles with
   other sets.  The shingles of all sets are dealt into buckets as packed
   arrays, counted there, and sets with too few shared ones are done.
3. Of the others, two that link have one of their rarest shared shingles in common,
   so chains of such common shingles enclose every link.
4. Inside each enclosed group a T-occurrence search finds the links: the shingles
   of a set name inverted lists, the short ones are merged with a heap, and the
   candidates that are left are looked up in the long ones by binary search
   (DivideSkip).  Sets once found leave the lists, so a large group of near copies
   costs one long search and many short ones.  A group above ``GROUP`` sets is
   searched by pairs of blocks in separate tasks.

Only the chain of links matters to the result, never the list of all pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected
from tidewater.llm.storage import shuffle_width, stored
from tidewater.operators.joins import split_by_keys
from tidewater.sources.tables import load

#: Words of a shingle, and the similarity in percent from which two texts link.
WORDS, PERCENT = 5, 75
#: Sets that one search task takes, and shingles that one counting task takes on average.
GROUP, BUCKET = 20_000, 4_000_000

#: Stands for the key of a set where a shingle belongs to several.
SHARED = -(1 << 63)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle."""
    hashed = list(map(xxhash.xxh3_64_intdigest, (text or "").encode("utf-8", "replace").lower().split()))
    each = np.array(hashed, np.uint64)
    n = min(words, len(each))
    if not n:
        return each
    out = np.full(len(each) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(29))) * _MIX + each[i:len(each) - n + 1 + i]
    return np.unique((out ^ (out >> np.uint64(32))) * _MIX)


def set_key(hashes: np.ndarray) -> int:
    """A signed 64-bit number for a shingle set; equal sets have equal ones."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def overlap_needed(a, b, percent: int = PERCENT):
    """Least overlap of sets of sizes ``a`` and ``b`` that link."""
    return -(-percent * (a + b) // (100 + percent))


class InvertedLists:
    """For each shingle the sets that hold it, in ascending order."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        owners = np.repeat(members, [len(sets[m]) for m in members])
        flat = np.concatenate([sets[m] for m in members])
        order = np.argsort(flat, kind="stable")
        self.owners = owners[order]
        self.tokens, self.starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(flat))

    def of(self, hashes: np.ndarray) -> list[np.ndarray]:
        at = np.searchsorted(self.tokens, hashes)
        at = at[at < len(self.tokens)]
        at = at[np.isin(self.tokens[at], hashes)]
        return [self.owners[self.starts[i]:self.ends[i]] for i in np.unique(at)]


def search(query: np.ndarray, lists: InvertedLists, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """All indexed sets that link with ``query``, by DivideSkip."""
    found = sorted(lists.of(query), key=len)
    least = -(-percent * len(query) // 100)  # no partner shares fewer
    if len(found) < least:
        return np.zeros(0, np.int64)
    # Skipping more long lists leaves less to merge and more to look up.
    skipped = min(least - 1, int(least / (0.01 * np.log2(len(found[-1]) + 1) + 1)))
    short, long = found[:len(found) - skipped], found[len(found) - skipped:]
    merged = np.fromiter(heapq.merge(*[x.tolist() for x in short]), np.int64)
    starts = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
    candidates, counts = merged[starts], np.diff(np.append(starts, len(merged)))
    kept = counts >= least - skipped
    candidates, counts = candidates[kept], counts[kept]
    for members in long:
        at = np.minimum(np.searchsorted(members, candidates), len(members) - 1)
        counts = counts + (members[at] == candidates)
    return candidates[counts >= overlap_needed(len(query), sizes[candidates], percent)]


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the first set it reaches by links."""
    sizes = np.array([len(s) for s in sets])
    group = np.full(len(sets), -1)
    waiting = np.arange(len(sets))
    lists, indexed = InvertedLists(sets, waiting), len(sets)
    left = len(sets)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        left -= 1
        while queue and left:
            near = search(sets[queue.pop()], lists, sizes, percent)
            near = near[group[near] < 0]
            group[near] = first
            left -= len(near)
            queue += near.tolist()
            if left < indexed / 2:  # most of what the lists hold is found already
                waiting = waiting[group[waiting] < 0]
                indexed = len(waiting)
                if indexed:
                    lists = InvertedLists(sets, waiting)
    return group


def _described(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "key": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())})


def _dealt(batches: Iterator[pa.RecordBatch], words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles of all sets by bucket: keys and sizes of the parts, then 32 bits of each hash.

    Of a shingle that several sets of a batch have only the first is sent.  A row without
    hashes holds how many such shingles each set has.
    """
    for batch in batches:
        sets = {set_key(s): s for t in batch.column("text").to_pylist() if len(s := shingles(t, words))}
        if not sets:
            continue
        flat = np.concatenate(list(sets.values()))
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
        _, first, times = np.unique(flat, return_index=True, return_counts=True)
        again = np.ones(len(flat), bool)
        again[first[times == 1]] = False  # what no other set of the batch has
        known = np.bincount(owner[again], minlength=len(sets)).astype(np.uint32)
        sent = np.sort(first)
        flat, owner = flat[sent], np.where(again[sent], -1, owner[sent])
        bucket = (flat % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((owner, bucket))
        bucket, owner = bucket[order], owner[order]
        rest = (flat[order] // np.uint64(buckets)).astype(np.uint32)
        keys = np.array([*sets, SHARED], np.int64)  # -1: owned by several
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        some = np.flatnonzero(known)
        rows = [(int(keys[0]) % buckets, keys[some].tobytes(), known[some].tobytes(), b"")]
        for start, end in zip(cuts, np.append(cuts[1:], len(bucket))):
            parts, counts = np.unique(owner[start:end], return_counts=True)
            rows.append((int(bucket[start]), keys[parts].tobytes(), counts.astype(np.uint32).tobytes(), rest[start:end].tobytes()))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
                              ["bucket", "keys", "counts", "hashes"])


def _count_shared(bucket: pa.Table, slots: int) -> pa.Table:
    """For each set the shingles in this bucket that another set has too, packed by slots of sets."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)

    # A set with copies in several tasks may be counted more than once: it is looked at further, and none is lost.
    told = np.array([h.as_py() == b"" for h in bucket.column("hashes")])
    known, bucket = bucket.filter(told), bucket.filter(~told)
    keys, counts, hashes = joined("keys", np.int64), joined("counts", np.uint32), joined("hashes", np.uint32)
    _, first = np.unique(keys, return_index=True)  # a set that several tasks sent counts once
    once = keys == SHARED
    once[first] = True
    kept = np.repeat(once, counts)
    owner = np.repeat(np.arange(len(keys)), counts)[kept]
    _, which, times = np.unique(hashes[kept], return_inverse=True, return_counts=True)
    several = np.bincount(which, keys[owner] == SHARED, len(times)) > 0
    shared = np.bincount(owner, (times > 1)[which] | several[which], len(keys))
    shared[keys == SHARED] = 0
    bucket = known
    keys = np.concatenate([keys, joined("keys", np.int64)])
    shared = np.concatenate([shared, joined("counts", np.uint32)])
    some = np.flatnonzero(shared)
    slot = keys[some] % slots
    order = np.argsort(slot, kind="stable")
    some, slot = some[order], slot[order]
    cuts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else slot
    parts = [some[i:j] for i, j in zip(cuts, [*cuts[1:], len(slot)])]
    return pa.table({"slot": pa.array(slot[cuts], pa.int64()),
                     "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     "counts": pa.array([shared[p].astype(np.int64).tobytes() for p in parts], pa.binary())})


def _sum_shared(slot: pa.Table) -> pa.Table:
    """Shared shingles of each set over all buckets."""
    keys, counts = (np.frombuffer(b"".join(slot.column(c).to_pylist()), np.int64) for c in ("keys", "counts"))
    distinct, which = np.unique(keys, return_inverse=True)
    return pa.table({"key": distinct, "shared": np.bincount(which, counts, len(distinct)).astype(np.int64)})


def _search_task(rows: pa.Table, percent: int) -> pa.Table:
    """Links inside one group, or between two blocks of it, as stars."""
    keys = rows.column("key").to_numpy()
    sets = [np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()]
    group = linked_groups(sets, percent)
    linked = np.flatnonzero(group != np.arange(len(sets)))
    return pa.table({"a": keys[linked], "b": keys[group[linked]]})


def _links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between set keys whose components are those of all links."""
    spark = docs.sparkSession
    width = shuffle_width(spark)
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(width, total // BUCKET)
    dealt = docs.select("text").mapInArrow(
        lambda b: _dealt(b, words, buckets), "bucket bigint, keys binary, counts binary, hashes binary")
    shared = dealt.groupBy("bucket") \
        .applyInArrow(lambda rows: _count_shared(rows, buckets), "slot bigint, keys binary, counts binary") \
        .groupBy("slot").applyInArrow(_sum_shared, "key bigint, shared bigint")
    hopeful = stored(classes.join(shared, "key").where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
                     .select("key", "doc_id", "n_shingles"), "hopeful-sets")

    # The shingles of the sets that are left, read from one document of each class.  No text is shuffled.
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "key": pa.array([set_key(s) for s in sets], pa.int64()),
                                   "hashes": pa.array([s.tobytes() for s in sets], pa.binary())})

    likely, _ = split_by_keys(docs, hopeful.select("doc_id"), "doc_id")
    sets = stored(likely.mapInArrow(sets_of, "doc_id bigint, key bigint, hashes binary")
                  .join(hopeful, ["key", "doc_id"], "left_semi")
                  .dropDuplicates(["key", "doc_id"]).drop("doc_id"), "shingle-sets")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.frombuffer(h, np.int64) for h in batch.column("hashes").to_pylist()]
            lengths = np.array([len(h) for h in hashes], np.int64)
            if len(hashes):
                yield pa.record_batch({"key": np.repeat(batch.column("key").to_numpy(), lengths),
                                       "hash": np.concatenate(hashes)})

    # Dealt out once, for the count and for the join with it; the filter makes both plans read the same exchange.
    each = sets.mapInArrow(spread, "key bigint, hash bigint").where("key is not null and hash is not null").repartition("hash")
    common = each.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("head")).where("n > 1")
    # Shingles that tie in this order have the same head, so it does not matter which of them a set takes.
    own = each.join(common, "hash").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "head"))).alias("common")) \
        .join(hopeful.select("key", "n_shingles"), "key")
    beyond = F.size("common") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    rarest = own.where(beyond > 0).select("key", F.explode(F.slice("common", 1, beyond.cast("int"))).alias("c"))
    groups = connected(rarest.select(F.col("key").alias("a"), F.col("c.head").alias("b")).distinct())

    members = sets.join(groups, F.col("key") == F.col("node")).select("key", "hashes", "root")
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / (GROUP / 2)).alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    # Blocks meet in pairs; a group of one block is one task, of two blocks another.
    other = F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(0).cast("bigint")))
                      .otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tasks = members.withColumn("other", other).where("blocks <= 2 or other <> block").withColumn("low", F.when(F.col("blocks") <= 2, 0).otherwise(F.least("block", "other"))) \
        .withColumn("high", F.when(F.col("blocks") <= 2, 0).otherwise(F.greatest("block", "other")))
    return tasks.select("root", "low", "high", "key", "hashes").groupBy("root", "low", "high") \
        .applyInArrow(lambda rows: _search_task(rows.select(["key", "hashes"]), percent), "a bigint, b bigint")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``df``.

    ``component_id`` is the smallest id that a document reaches by links, its own
    included.  Documents without words link with nothing.  Rows with a null id
    link with nothing either and have a null component.  Ids are integers.
    """
    docs = df.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(docs.mapInArrow(lambda b: _described(b, words), "doc_id bigint, n_shingles bigint, key bigint"), "shingles")
    classes = described.where("key is not null and doc_id is not null").groupBy("key") \
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    linked = connected(_links(docs.where("doc_id is not null"), classes, words, percent))
    named = linked.join(classes, F.col("node") == F.col("key")) \
        .groupBy("root").agg(F.min("doc_id").alias("component"))
    named = linked.join(named, "root").select(F.col("node").alias("key"), "component")
    found = classes.join(named, "key", "left") \
        .select(F.col("key").alias("c_key"), F.coalesce("component", "doc_id").alias("component"))
    same = F.when(F.col("doc_id").isNotNull(), F.col("key")) == F.col("c_key")
    return described.join(found, same, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay when each group of near copies keeps its smallest id.

    Rows with a null id stay.  Rows that repeat an id stay together when one of them does.
    """
    gone = stored(near_duplicates(df, id_col, text_col).where("doc_id is not null").groupBy("doc_id")
                  .agg(F.min(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone")
                  .select("doc_id"), "near-copies")
    rows = df.select(F.col(id_col).cast("bigint").alias("doc_id"), F.struct("*").alias("row"))
    likely, others = split_by_keys(rows, gone, "doc_id")
    return others.union(likely.join(gone, "doc_id", "left_anti")).select("row.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(load(spark, root, "documents"))
