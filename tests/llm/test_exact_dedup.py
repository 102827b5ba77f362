import hashlib
import re
from collections import defaultdict

import pytest

from tests.compare import assert_same
from tests.conftest import data
from tidewater.llm import exact_dedup

# Made-up rows: white-space variants, copies, a null text, an empty text, repeated and null ids.
ROWS = [
    (5, "one two  three", "a"), (2, "one\ttwo three", "b"), (9, "one two three ", "c"),
    (7, None, "d"), (3, "", None), (3, "", None), (None, "one two three", "e"),
    (None, "only here", "f"), (11, " ", "g"), (12, " ", "h"), (13, "x" * 300_000, "i"),
    (14, "x" * 300_000, "j"), (15, "Straße\r\nhier", "k"), (15, "Straße\nhier", "l"),
]
SCHEMA = "doc_id bigint, text string, copies string"  # 'copies' clashes with a name the operator adds


def expected():
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[re.sub(r"[ \t\n\v\f\r]+", " ", text or "")].append(doc_id)
    out = []
    for content, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        sha = hashlib.sha256(content.encode()).hexdigest()
        first = True
        for i in ids:
            out.append((i, keep, len(ids), first and i == keep, sha))
            first = first and i != keep
    return sorted(out, key=str)


@pytest.mark.parametrize("parts", [1, 5])
def test_small_rows(spark, parts):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(parts)
    got = sorted((tuple(r) for r in exact_dedup.exact_copies(df).collect()), key=str)
    assert got == expected()


@pytest.mark.parametrize("table_bytes", [4_000, 1 << 20])
def test_small_tables_spill_and_keep_the_result(spark, table_bytes):
    rows = [r for r in ROWS if len(r[1] or "") < 1000]
    df = spark.createDataFrame(rows * 3 + [(i, f"text {i % 40}", "z") for i in range(100, 300)], SCHEMA)
    got = exact_dedup.distinct_texts(df, table_bytes=table_bytes, fan_out=6)
    assert got.columns == ["doc_id", "text", "copies", "copies", "text_sha256"]
    kept = [tuple(r) for r in got.collect()]
    assert len(kept) == len({r[4] for r in kept}) == len({e[4] for e in expected()}) - 1 + 40
    assert sum(r[3] for r in kept) == (len(ROWS) - 2) * 3 + 200
    assert {r[0] for r in kept if (r[1] or "").startswith("text ")} == set(range(100, 140))


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_copies(df).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    assert_same(exact_dedup.exact_copies_job(spark, data(folder)), data(folder), exact_dedup.EXACT_COPIES_SQL)
