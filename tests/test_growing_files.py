"""Lines of growing files: each comes once, whole, over batches and restarts."""

from tidewater.sources.growing_files import growing_lines
from tidewater.streaming.core import for_each_batch


def test_each_line_comes_once_and_whole(spark, scratch):
    import os
    os.makedirs(f"{scratch}/logs/a")
    seen = []

    def follow():
        for_each_batch(growing_lines(spark, f"{scratch}/logs", part_bytes=7),
                       lambda batch, n: seen.append(sorted(tuple(r) for r in batch.collect())), f"{scratch}/_checkpoint")

    def add(name, text):
        with open(f"{scratch}/logs/{name}", "ab") as f:
            f.write(text)

    add("a/1.log", b"one\ntwo is a long line\r\n\nhal")
    add("2.log", "Zo\u00eb\n".encode())
    add("3.log.gz", b"packed\n")
    follow()
    assert seen.pop() == [("2.log", 0, "Zo\u00eb"), ("a/1.log", 0, "one"), ("a/1.log", 4, "two is a long line"), ("a/1.log", 24, "")]
    add("a/1.log", b"f\nlast\nopen")
    follow()
    assert seen.pop() == [("a/1.log", 25, "half"), ("a/1.log", 30, "last")]
    follow()
    assert not [rows for rows in seen if rows]
