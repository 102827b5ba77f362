"""Exact deduplication of texts by recursive hash partitioning.

Records are dealt into buckets by a hash of their normalised text.  Each bucket
is read once into an open-addressing table that compares complete contents and
holds a bounded number of bytes.  Records whose content finds no room are
written to spill files in the shared folder, which the next level deals out
again under another hash, until every bucket fits.

Copies of one text are merged inside each input task first, so a text that
makes up a third of the corpus reaches its bucket as one record per task.

Two texts are equal when they are identical after every run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) is replaced
by one space; a null text counts as empty.  Of equal texts the record with the
smallest id stays, a null id comes last, and of records that repeat an id one
stays.  Columns beside the id and the text may have any name and type.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import shuffle_width, work_folder
from tidewater.sources.tables import load

_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def normalised(text: bytes) -> bytes:
    """The text with every run of white space turned into one space."""
    text = text.translate(_BLANKS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def normalised_sha256(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the normalised text, as a column expression."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+", " "), 256)


class ContentTable:
    """Open-addressing hash table from a complete content to its entry number."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.bytes = 0

    def _slot(self, digest: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = digest & mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == digest and self.contents[entry] == content:
                break
            at = (at + 1) & mask
        return at

    def find(self, digest: int, content: bytes) -> int:
        """The entry of ``content``, or -1."""
        return self.slots[self._slot(digest, content)]

    def add(self, digest: int, content: bytes) -> int:
        """Add a content that the table does not hold yet."""
        if 2 * len(self.contents) >= len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for entry, (h, c) in enumerate(zip(self.hashes, self.contents)):
                self.slots[self._slot(h, c)] = entry
        self.slots[self._slot(digest, content)] = entry = len(self.contents)
        self.hashes.append(digest)
        self.contents.append(content)
        self.bytes += len(content) + 200
        return entry


class _Merger:
    """The records that stay so far, one for each content in the table."""

    def __init__(self) -> None:
        self.table = ContentTable()
        self.keys: list[tuple] = []
        self.copies: list[int] = []
        self.rows: list[tuple[int, int]] = []  # (number of the kept batch, row in it)
        self.batches: list[pa.RecordBatch] = []
        self.held = 0

    def keep(self, batch: pa.RecordBatch, changed: dict[int, int]) -> None:
        """Hold the rows of ``batch`` that entries now point to (entry: row)."""
        if changed:
            part = batch.take(pa.array(list(changed.values()), pa.int64()))
            for row, entry in enumerate(changed):
                self.rows[entry] = (len(self.batches), row)
            self.batches.append(part)
            self.held += part.num_rows
            if self.held > 2 * len(self.rows) + 1000:  # mostly rows that a smaller id replaced
                self.batches, self.held = [self.live()], len(self.rows)
                self.rows = [(0, row) for row in range(len(self.rows))]

    def live(self) -> pa.RecordBatch:
        starts, at = [], 0
        for b in self.batches:
            starts.append(at)
            at += b.num_rows
        picked = pa.array([starts[b] + row for b, row in self.rows], pa.int64())
        # 64-bit offsets are not needed: a table is far below 2 GB
        return pa.Table.from_batches(self.batches).take(picked).combine_chunks().to_batches()[0]

    def result(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            rows = self.live()
            at = rows.schema.get_field_index("copies")
            yield rows.set_column(at, rows.schema.field(at), pa.array(self.copies, pa.int64()))


def _merge_copies(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, budget: int,
                  last: bool) -> Iterator[pa.RecordBatch]:
    """Merge records of equal content.

    When the table is full, a bucket (``last``) passes records of other
    contents on as spilled; an input task puts out what it has and starts anew.
    """
    merger = _Merger()
    for batch in batches:
        texts = batch.column(text_col).cast(pa.binary()).to_pylist()
        ids = batch.column(id_col).to_pylist()
        counts = batch.column("copies").to_pylist()
        digests = batch.column("digest").to_pylist()
        changed: dict[int, int] = {}
        spilled: list[int] = []
        for row, text in enumerate(texts):
            content = normalised(text or b"")
            if digests[row] is None:
                digests[row] = hashlib.sha256(content).digest()
            h = int.from_bytes(digests[row][:8], "little")
            entry = merger.table.find(h, content)
            key = (ids[row] is None, ids[row])
            if entry < 0:
                if last and merger.table.bytes >= budget:
                    spilled.append(row)
                    continue
                entry = merger.table.add(h, content)
                merger.keys.append(key)
                merger.copies.append(counts[row])
                merger.rows.append((0, 0))
                changed[entry] = row
            else:
                merger.copies[entry] += counts[row]
                if key != merger.keys[entry] and (key[0], key[1]) < merger.keys[entry]:
                    merger.keys[entry] = key
                    changed[entry] = row
        at = batch.schema.get_field_index("digest")
        batch = batch.set_column(at, batch.schema.field(at), pa.array(digests, pa.binary()))
        merger.keep(batch, changed)
        if spilled:
            out = batch.take(pa.array(spilled, pa.int64()))
            at = out.schema.get_field_index("spilled")
            yield out.set_column(at, out.schema.field(at), pa.array([True] * len(spilled)))
        if not last and merger.table.bytes >= budget:
            yield from merger.result()
            merger = _Merger()
    yield from merger.result()


def distinct_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep_text: bool = True, table_bytes: int = 48 << 20, fan_out: int = 5_000) -> DataFrame:
    """One record for each distinct text: the columns of ``df``, then ``copies``
    (records with that text) and ``text_sha256`` (lower-case hex).

    ``keep_text=False`` leaves the text out (null) where only the decision is
    wanted.  ``table_bytes`` bounds the contents that one table holds and
    ``fan_out`` the buckets that one level of spill files is dealt into; they
    change the number of levels, never the result.  Runs one Spark job for
    each level and keeps the result in the shared folder.
    """
    kept = _distinct(df, id_col, text_col, keep_text, table_bytes, fan_out)
    return kept.toDF(*df.columns, "copies", "text_sha256")


def without_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The records of ``df`` that stay, with its columns, whatever they are called."""
    kept = _distinct(df, id_col, text_col)
    return kept.select(kept.columns[:-2]).toDF(*df.columns)


def _distinct(df: DataFrame, id_col: str, text_col: str, keep_text: bool = True,
              table_bytes: int = 48 << 20, fan_out: int = 5_000) -> DataFrame:
    """``distinct_texts`` under names of its own: c0, c1 and so on, then the two added columns."""
    spark = df.sparkSession
    names = [f"c{i}" for i in range(len(df.columns))]  # own names, whatever the columns are called
    cid, ctext = names[df.columns.index(id_col)], names[df.columns.index(text_col)]
    records = df.toDF(*names).withColumns({
        "digest": F.lit(None).cast("binary"), "copies": F.lit(1).cast("bigint"),
        "spilled": F.lit(False)})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in records.schema])

    def step(last: bool):
        return lambda batches: _merge_copies(batches, cid, ctext, table_bytes, last)

    rows = records.mapInArrow(step(False), schema)
    buckets, level, paths = shuffle_width(spark), 0, []
    work = work_folder(spark, "exact-dedup")
    while True:
        dealt = rows.repartition(buckets, F.xxhash64("digest", F.lit(level)))
        merged = dealt.mapInArrow(step(True), schema)
        if not keep_text:
            merged = merged.withColumn(ctext, F.when(F.col("spilled"), F.col(ctext)))
        paths.append(f"{work}/level-{level}")
        merged.write.parquet(paths[-1])
        rows = spark.read.schema(schema).parquet(paths[-1]).where("spilled")
        size = rows.agg(F.sum(F.coalesce(F.octet_length(ctext), F.lit(0)) + 200)).first()[0]
        if not size:
            break
        rows = rows.withColumn("spilled", F.lit(False))
        buckets, level = min(2 * size // table_bytes + 2, fan_out), level + 1
    kept = spark.read.schema(schema).parquet(*paths).where("not spilled")
    return kept.select(*names, "copies", F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every record its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Records with the same id and text are counted together before they are
    joined with the decision on their text, then given back one by one.
    """
    narrow = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kept = distinct_texts(narrow, keep_text=False).select(
        F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"), "text_sha256")
    members = narrow.select("doc_id", normalised_sha256(F.col("text")).alias("text_sha256")) \
        .groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("times"))
    joined = members.join(kept, "text_sha256")
    return joined.select(
        "doc_id", "keep_id", "group_size", "text_sha256",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))).alias("nth"),
    ).select("doc_id", "keep_id", "group_size",
             (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
             "text_sha256")


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat an earlier document's text, and which one stays."""
    return exact_copies(load(spark, root, "documents"))


#: The same decisions stated in SQL over the ``documents`` table.
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
