"""A stream of the lines that are added to growing text files, such as server logs.

Spark's own file stream takes a file once, when it appears, and misses what is added later.
This source remembers how far each file was read, in bytes, and always stops at the end of a
line: a line still being written waits for the next batch.  A query that resumes from its
checkpoint goes on at exactly that place, so no line is lost or read twice.

Files must only grow.  One that became shorter is an error, since its old end says nothing
about its new text.  Files are read through pyarrow's file systems, compressed ones are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SCHEMA = "file_name string, position bigint, value string"
PACKED = (".gz", ".bz2", ".zst", ".lz4", ".snappy")


@dataclass
class Lines(InputPartition):
    """The lines that start from byte ``start`` up to, not including, byte ``stop`` of a file."""
    path: str
    start: int
    stop: int


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files").load(folder)``; ``partBytes`` sets how much a task reads."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> GrowingFilesReader:
        return GrowingFilesReader(self.options["path"], int(self.options.get("partBytes", 64 << 20)))


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, part_bytes: int):
        self.folder, self.part_bytes = folder, part_bytes
        self.ends: dict[str, tuple[int, int]] = {}  # size when last seen, end of the last whole line

    def _open(self) -> tuple[fs.FileSystem, str]:
        local = self.folder.removeprefix("file:")
        return fs.FileSystem.from_uri("file://" + local if local.startswith("/") and not local.startswith("//") else self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The end of the last whole line of each file."""
        store, root = self._open()
        offsets = {}
        for f in store.get_file_info(fs.FileSelector(root, recursive=True)):
            if f.is_file and not f.base_name.startswith(("_", ".")) and not f.base_name.endswith(PACKED):
                size, end = self.ends.get(f.path, (0, 0))
                if f.size != size:
                    end = last_line_end(store, f.path, f.size)
                    self.ends[f.path] = f.size, end
                offsets[f.path[len(root):].lstrip("/")] = end
        return offsets

    def partitions(self, start: dict, end: dict) -> list[Lines]:
        parts = []
        for path, stop in sorted(end.items()):
            begin = start.get(path, 0)
            if stop < begin:
                raise ValueError(f"{path} had {begin} bytes of whole lines and now has {stop}; files must only grow")
            parts += [Lines(path, at, min(at + self.part_bytes, stop)) for at in range(begin, stop, self.part_bytes)]
        return parts or [Lines("", 0, 0)]

    def read(self, partition: Lines) -> Iterator[tuple]:
        if partition.start == partition.stop:
            return
        store, root = self._open()
        with BufferedReader(store.open_input_file(f"{root.rstrip('/')}/{partition.path}"), 1 << 20) as file:
            at = partition.start
            if at:  # a line that began in the part before belongs there
                file.seek(at - 1)
                at += len(file.readline()) - 1
            file.seek(at)
            while at < partition.stop:
                line = file.readline()
                yield partition.path, at, line.rstrip(b"\r\n").decode("utf-8", "replace")
                at += len(line)


def last_line_end(store: fs.FileSystem, path: str, size: int, step: int = 1 << 16) -> int:
    """Where the last line break before byte ``size`` ends; 0 if there is none."""
    with store.open_input_file(path) as file:
        while size > 0:
            begin = max(0, size - step)
            file.seek(begin)
            found = file.read(size - begin).rfind(b"\n")
            if found >= 0:
                return begin + found + 1
            size = begin
    return 0


def growing_lines(spark: SparkSession, folder: str, part_bytes: int = 64 << 20) -> DataFrame:
    """The lines of all text files below ``folder``, now and as they grow, with file and byte position."""
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("growing_files").option("partBytes", part_bytes).load(folder)
