"""Web archives (WARC): writing pages and reading records back as a table.

Pages with equal payloads are archived once: the record of the largest page id is a
``response`` that holds the payload, the others are ``revisit`` records that
refer to it.  Digests are SHA-1 in base 32, as archives write them.

Archives are written and read by a Python data source.  Each record is a gzip member of
its own, as archives are usually packed, and the member says how long it is.  The reader plans
one partition per file, takes filters on record type, target address and id, unpacks the
headers of a record first, and skips the payload of a record that a filter rejects, or of
every record when the payload isn't asked for, without unpacking it.  It also reads plain
archives and those of other writers; where these are packed, it has to unpack them whole.

The files of a write get their names when all tasks are done.  A lost or repeated task
leaves nothing that a reader would take.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from tidewater.session import new_work_dir
from tidewater.sources.tables import load

#: Ends the headers of a record, and the record.
END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Says that a revisit has the payload of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every 5 hexadecimal digits are 4 digits of it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) below ``path``.

    Equal payloads of ``min_bytes`` or more are stored once.  A null html is an
    empty payload; line breaks in an address become spaces.  Rows that repeat the
    largest id of a payload are all responses.
    """
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", sha1_base32(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    stored = rows.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"))
    # Without the texts, so that copies cost the join a few bytes each.
    roles = rows.select("page_id", "digest").distinct().join(stored, "digest", "left") \
        .where("page_id <> holder").select(F.col("page_id").alias("r_id"), F.col("digest").alias("r_digest"), "holder")
    same = F.col("page_id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest"))
    rows = rows.join(roles, same, "left")
    revisit = F.col("holder").isNotNull()
    block = F.when(revisit, "").otherwise(F.col("html"))
    header = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("bytes").cast("string")),  # of the full payload, also in revisits
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">")),  # null: left out
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    pages.sparkSession.dataSource.register(WarcSource)
    rows.select(F.concat_ws("\r\n", *header).alias("header"), block.alias("block")) \
        .write.format("warc").mode("append").save(path)


SCHEMA = ("record_type string, record_id string, target_uri string, payload_digest string, "
          "payload_length bigint, refers_to string, payload binary")
_HEADERS = {
    "record_type": b"warc-type", "record_id": b"warc-record-id", "target_uri": b"warc-target-uri",
    "payload_digest": b"warc-payload-digest", "refers_to": b"warc-refers-to",
}


#: Start of a gzip member whose extra field, named "tw", holds the length of the whole member.
_MEMBER = struct.Struct("<4sIHH2sHQ")
_MARK = (b"\x1f\x8b\x08\x04", 0, 0xff00, 12, b"tw", 8)


def packed(record: bytes) -> bytes:
    """A gzip member with one record."""
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(record) + deflate.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xffffffff)
    return _MEMBER.pack(*_MARK, _MEMBER.size + len(body) + len(end)) + body + end


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; ``option("payload", "false")`` leaves payloads out.

    Writing takes the columns ``header`` and ``block`` and adds files to the folder.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode('append')")
        return WarcWriter(self.options["path"])


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task to a hidden folder of this write, and moves the files out when all are complete."""

    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        store, path = _store(self.path)
        return store, path, f"{path}/_writing-{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, _, hidden = self._folders()
        store.create_dir(hidden, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{hidden}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in iterator:
                for header, block in zip(batch.column("header"), batch.column("block")):
                    out.write(packed((header.as_py() + END + block.as_py() + END).encode("utf-8", "replace")))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path, hidden = self._folders()
        store.create_dir(hidden, recursive=True)
        for message in messages:
            if message is not None:
                store.move(f"{hidden}/{message.name}", f"{path}/{message.name}")
        store.delete_dir(hidden)  # with what lost attempts left

    def abort(self, messages: list[Written | None]) -> None:
        store, _, hidden = self._folders()
        if store.get_file_info(hidden).type == fs.FileType.Directory:
            store.delete_dir(hidden)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = str(options.get("payload", "true")).lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality filters on headers; the rest stays with Spark."""
        for f in filters:
            name = f.attribute[0]
            if isinstance(f, (EqualTo, In)) and name in _HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = _store(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file and f.size]
        return [InputPartition(f.path) for f in sorted(files, key=lambda f: -f.size)
                if not any(part.startswith(("_", ".")) for part in f.path[len(path):].split("/"))]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = _store(self.path)
        with store.open_input_file(partition.value) as raw:
            yield from self.members(raw) if partition.value.endswith(".gz") else self.records(raw)

    def members(self, file: pa.NativeFile, step: int = 1 << 12) -> Iterator[tuple]:
        """Records of an archive packed one by one; of unwanted ones only the headers are unpacked."""
        at, end, near = 0, file.size(), io.BufferedReader(file, 1 << 20)
        while at < end:
            near.seek(at)
            start = near.read(_MEMBER.size)
            if len(start) < _MEMBER.size or (mark := _MEMBER.unpack(start))[:-1] != _MARK:
                near.seek(at)  # from here on by another writer
                yield from self.records(pa.CompressedInputStream(pa.PythonFile(near, "r"), "gzip"))
                return
            left, unpack, text, part = mark[-1] - _MEMBER.size, zlib.decompressobj(wbits=-15), b"", b""
            while (cut := text.find(b"\r\n\r\n")) < 0 and (part or left):
                if not part:
                    part = near.read(min(step, left))
                    left -= len(part)
                text += unpack.decompress(part, step)
                part = unpack.unconsumed_tail
            row, length, take = self.described(text[:cut])
            if take:
                payload = None
                if self.payload:
                    text += unpack.decompress(part + near.read(left))
                    payload = text[cut + len(END):cut + len(END) + length]
                yield (*row, payload)
            at += mark[-1]

    def described(self, head: bytes) -> tuple[tuple, int, bool]:
        """What the headers of a record say: its row without the payload, the length of its block, and if it's wanted."""
        lines = head.strip(b"\r\n").split(b"\r\n")
        header = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in lines[1:])}
        length = int(header.get(b"content-length", 0))
        row = {name: header[key].decode("utf-8", "replace") if key in header else None for name, key in _HEADERS.items()}
        take = all(row[name] in values for name, values in self.wanted.items())
        full = int(header.get(b"warc-payload-length", length))
        return (row["record_type"], row["record_id"], row["target_uri"], row["payload_digest"], full, row["refers_to"]), length, take

    def records(self, file, chunk: int = 1 << 20) -> Iterator[tuple]:
        """Records of one archive; the bytes of unwanted payloads are passed over, not kept."""
        held, at = b"", 0
        while True:
            while (end := held.find(b"\r\n\r\n", at)) < 0:
                more = file.read(chunk)
                if not more:
                    return
                held, at = held[at:] + more, 0
            row, length, take = self.described(held[at:end])
            at = end + 4
            payload = None
            if take and self.payload:
                if len(held) - at < length:
                    held, at = held[at:] + file.read(length - (len(held) - at)), 0
                payload = held[at:at + length]
            behind = at + length + len(END)  # where the next record starts
            if behind <= len(held):
                at = behind
            else:
                _pass_over(file, behind - len(held), chunk)
                held, at = b"", 0
            if take:
                yield (*row, payload)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; ``s3a`` and ``s3n`` are Hadoop's names for ``s3``."""
    scheme, mark, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path)


def _pass_over(file, count: int, chunk: int) -> None:
    """Go ``count`` bytes on; a compressed file has to be unpacked for that."""
    if file.seekable():
        file.seek(count, 1)
    else:
        while count > 0 and (part := file.read(min(count, chunk))):
            count -= len(part)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_number(record_id: Column) -> Column:
    """The page id in a record id that ``write_archives`` wrote; null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d*)>$", 1).try_cast("bigint")


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list the records as the archives hold them."""
    path = new_work_dir(spark, "web-archives")
    write_archives(load(spark, root, "pages"), path)
    return read_archives(spark, path, payload=False).select(
        page_number(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        page_number(F.col("refers_to")).alias("refers_to"))
