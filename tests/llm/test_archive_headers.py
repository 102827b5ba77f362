"""What the records of an archive say about themselves."""

import gzip
import re
import zlib
from pathlib import Path

import pytest
from pyarrow import fs

from tidewater.llm import warc


def test_records_have_dates_and_revisits_a_profile(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "<p>x</p>"), (2, "http://b", "<p>x</p>"), (3, "http://c", None)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w")
    records = [r.value for r in spark.read.option("lineSep", warc.END).text(f"{scratch}/w").collect() if r.value.startswith("WARC/1.1")]
    assert len(records) == 3
    for r in records:
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r)
        assert (f"WARC-Profile: {warc.SAME_PAYLOAD}" in r) == ("WARC-Type: revisit" in r)
    assert sorted(r.record_type for r in warc.read_archives(spark, f"{scratch}/w").collect()) == ["response", "response", "revisit"]


def test_object_store_paths_of_hadoop(monkeypatch):
    asked = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Any", (), {"from_uri": staticmethod(lambda uri: asked.append(uri) or (fs.LocalFileSystem(), uri))}))
    for path in ("s3a://bucket/w", "s3://bucket/w", "/data/s3a/w", "file:///w"):
        warc._store(path)
    assert asked == ["s3://bucket/w", "s3://bucket/w", "/data/s3a/w", "file:///w"]


def record(name, text):
    return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def test_payloads_of_unwanted_records_stay_packed(tmp_path, monkeypatch):
    texts = {f"r{i}": "".join(chr(33 + (i * j * j + j // 7) % 90) for j in range(200_000)) for i in range(1, 6)}
    (tmp_path / "a.warc.gz").write_bytes(b"".join(warc.packed(record(name, text)) for name, text in texts.items()))
    unpacked, plain = [], zlib.decompressobj

    class Counting:
        def __init__(self, wbits):
            self.inner = plain(wbits=wbits)

        def decompress(self, part, most=0):
            out = self.inner.decompress(part, most)
            unpacked.append(len(out))
            return out

        unconsumed_tail = property(lambda self: self.inner.unconsumed_tail)

    monkeypatch.setattr(warc.zlib, "decompressobj", Counting)
    reader = warc.WarcReader({"path": str(tmp_path)})
    reader.wanted = {"record_id": {"r3"}}
    [part] = reader.partitions()
    assert [(r[1], r[-1].decode()) for r in reader.read(part)] == [("r3", texts["r3"])]
    assert sum(unpacked) < 1.2 * len(texts["r3"])


@pytest.mark.parametrize("pack", [gzip.compress, lambda whole: b"".join(map(gzip.compress, re.split(b"(?=WARC/1.1)", whole)[1:]))])
def test_archives_of_other_writers(tmp_path, pack):
    own, other = warc.packed(record("own", "x" * 9)), record("b", "y" * 3_000_000) + record("c", "") + record("d", "z")
    (tmp_path / "mixed.warc.gz").write_bytes(own + pack(other))
    (tmp_path / "plain.warc").write_bytes(other)
    (tmp_path / "_hidden").mkdir()
    (tmp_path / "_hidden" / "cut.warc.gz").write_bytes(own[:40])
    reader = warc.WarcReader({"path": str(tmp_path)})
    found = sorted((r[1], len(r[-1])) for part in reader.partitions() for r in reader.read(part))
    assert found == [("b", 3_000_000)] * 2 + [("c", 0)] * 2 + [("d", 1)] * 2 + [("own", 9)]


def test_each_record_is_a_gzip_member_and_an_empty_table_an_empty_archive(spark, scratch):
    pages = spark.range(40).selectExpr("id as page_id", "'http://a' as url", "concat('<p>', id) as html")
    warc.write_archives(pages, f"{scratch}/w")
    files = [f.read_bytes() for f in Path(scratch, "w").iterdir()]
    assert sum(f.count(b"\x1f\x8b\x08\x04") for f in files) == 40
    assert sum(gzip.decompress(f).count(b"WARC/1.1\r\n") for f in files) == 40
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
