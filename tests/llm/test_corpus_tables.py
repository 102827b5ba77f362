"""Source mixing, near copies, web pages, archives and tokens against plain versions of the same."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data
from tidewater.llm import bpe, html_extraction, mixing, ngram_join, warc
from tidewater.llm.storage import stored
from tidewater.session import shared_root


def linked(rows, words=5, percent=75):
    """Brute force: all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i in range(len(rows))}


def test_near_copies_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    # Made-up texts: a chain in which neighbours are alike, copies, short and empty texts.
    rows = [(100 - k, " ".join(base[k:k + 40])) for k in range(12)]
    rows += [(i, " ".join(base[20:50]) + f" end{i % 3}") for i in range(200, 212)]
    rows += [(1, None), (2, ""), (3, "  "), (4, "One two"), (5, "one TWO"), (6, "one two three four five six"),
             (7, "one two three four five"), (8, "É a b c d"), (9, "é a b c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(df).collect()}
    assert got == linked(rows)
    assert ngram_join.near_duplicates(df.where("doc_id < 0")).count() == 0
    kept = {r.doc_id for r in ngram_join.without_near_copies(df).collect()}
    assert kept == {k for k, (_, c) in got.items() if k == c}


def test_shingles_shared_in_and_between_batches(spark):
    """Made-up texts with a common footer, some with copies in other batches."""
    footer = " all rights reserved by the owner of this page"
    rows = [(i, " ".join(f"w{i // 3}x{j + i % 3}" for j in range(40)) + footer) for i in range(90)]
    rows += [(1000 + i, text) for i, text in rows[::7]]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(9)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(df).collect()}
    assert got == linked(rows)


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    rows = [(i, " ".join(f"w{j}" for j in range(30)) + f" end{i}") for i in range(60)]
    monkeypatch.setattr(ngram_join, "GROUP", 20)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in ngram_join.near_duplicates(df).collect()} == {0}


def test_near_copies_shuffle_no_texts(spark):
    """Made-up texts of random words; every tenth has a near copy."""
    draw = random.Random(5)
    rows = [(i, " ".join(f"{draw.getrandbits(96):024x}" for _ in range(200))) for i in range(2000)]
    rows += [(5000 + i, text + " end") for i, text in rows[::10]]
    df = stored(spark.createDataFrame(rows, "doc_id long, text string"), "texts")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {f: f.stat().st_size for folder in folders for f in Path(folder.getPath()).glob("*/shuffle_*.data")}

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        before = shuffled()
        kept = {r.doc_id for r in ngram_join.without_near_copies(df).collect()}
        written = sum(size for f, size in shuffled().items() if f not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert kept == set(range(2000))
    assert 0 < written < sum(len(text) for _, text in rows) / 2


def test_targets_share_everything_within_limits(spark):
    totals = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 2.0), ("c", 40, 3.0), (None, 500, 1.0), ("z", 0, 2.0)],
                                   "source string, source_size long, weight double")
    rows = mixing.targets(totals).collect()
    assert sum(r.target for r in rows) == pytest.approx(1550)
    free = [r for r in rows if r.target < 3 * r.source_size - 1e-6]
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in rows)
    assert max(r.target / r.weight for r in free) == pytest.approx(min(r.target / r.weight for r in free))


def test_mix_meets_targets_and_repeats(spark):
    root = data("sf0.01")
    rows = mixing.mix_sources_job(spark, root).collect()
    assert sorted(rows) == sorted(mixing.mix_sources_job(spark, root).collect())
    taken, target = {}, {}
    for r in rows:
        assert r.taken <= 3 * r.size
        key = r.source_size
        taken[key], target[key] = taken.get(key, 0) + r.taken, r.target
    assert all(abs(taken[k] - target[k]) <= 0.02 * target[k] for k in target)
    odd = spark.createDataFrame([(None, None, None), (1, "", "s"), (1, "a b", "s"), (1, "a b", "s")],
                                "doc_id long, text string, source string")
    assert mixing.mix_plan(odd).count() == 4 and mixing.mixed(odd).columns == odd.columns
    assert mixing.mix_plan(odd.where("doc_id > 5")).count() == 0


def test_low_weights_meet_their_target(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("12 34 56 "), F.col("id")).alias("text"),
                                      F.when(F.col("id") < 15_000, "log").otherwise("other").alias("source"))
    for weight in (0.05, 0.001):
        plan = mixing.mix_plan(docs, quality=lambda text: F.lit(weight)).groupBy("doc.source").agg(
            F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target")).collect()
        assert len(plan) == 2 and all(abs(r.taken - r.target) <= 4 for r in plan), plan


def test_articles(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="x ad">buy</div><article><h1>Head</h1>'
            '<p><b>One&nbsp;t</b>wo<br>three<p>Four &amp; five</article><div id=comments>no</div><footer>f</footer>')
    assert html_extraction.main_text(page) == "Head One two three Four & five"
    assert html_extraction.main_text(None) == html_extraction.main_text("") == ""
    # A box that recurs on pages without a marked article is template; the paragraphs are not.
    rows = [(i, "http://h.example/" + str(i), f"<body><div>Same box</div><div><p>Common<p>Text {i}</div>") for i in range(12)]
    df = spark.createDataFrame([*rows, (99, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_articles(df).collect()}
    assert got == {i: f"Common Text {i}" for i in range(12)} | {99: ""}


def test_marks_never_remove_the_article():
    post = '<h1 class="post-header">Head</h1><p>Some text of the article'
    around = '<div class="ad">buy</div>{}<div id="comments"><article class="comment">A long comment, longer than all else here</article></div>'
    for page in (
        f'<body class="has-sidebar"><article>{post}</article>',
        f'<html class="no-header"><body><div id="page" class="header-fixed"><article>{post}</article></div>',
        f'<div class="header"><main class="with-sidebar">{post}</main></div>',
        f'<article class="post comments-open">{post}</article>',
        '<article><div class="post-header"><h1>Head</h1></div><div class="no-sidebar"><p>Some text of the article</div></article>',
        f'<div id="page" class="header-fixed">{post}</div><div class="sidebar">Links</div>',
    ):
        assert html_extraction.main_text(page) == "Head Some text of the article", page
        if "<article" in page:
            assert html_extraction.main_text(around.format(page)) == "Head Some text of the article", page
    teaser = '<div class="related-posts"><article>More</article></div>'
    assert html_extraction.main_text(f"<article>{post}</article>{teaser}") == "Head Some text of the article"


def test_template_is_found_whatever_the_size_of_the_host(spark):
    # Six equal sections, each with its own box; one page comes twice.
    rows = [(i, f"http://h.example/{i}", f"<body><div>Box of section {i % 6}</div><div><p>Text {i}</div>") for i in range(72)]
    df = spark.createDataFrame([*rows, (72, *rows[0][1:])], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_articles(df).collect()}
    assert got == {i: f"Text {i % 72}" for i in range(73)}


def test_boxes_are_counted_on_pages_with_an_article_too(spark):
    teaser, links = "<div><article>Read this</article></div>", "<ul><li>Home<li>Shop</ul>"
    rows = [(i, f"http://h.example/{i}", f"<body><nav>{links}</nav>{teaser}<article><p>The own text of page {i}</article>") for i in range(12)]
    rows += [(12, "http://h.example/12", f"<body>{links}<div><p>No article element</div>"),
             (13, "http://other.example/", f"<body>{links}{teaser}<article><p>The own text of page 13</article>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_articles(df).collect()}
    assert got == {i: f"The own text of page {i}" for i in range(12)} | {12: "No article element", 13: "Read this The own text of page 13"}


def test_archives_round_trip(spark, scratch):
    tricky = "a\r\n\r\nWARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n"
    rows = [(1, "u\r\nx: y", tricky), (2, None, None), (3, "v", "é\r\n" * 700_000), (4, "w", ""), (5, "v", tricky)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{scratch}/archives")
    found = warc.read_archives(spark, f"{scratch}/archives")
    held = {r.record_id: (r.record_type, r.refers_to, bytes(r.payload).decode()) for r in found.collect()}
    name = "<urn:page:{}>".format
    assert held == {name(1): ("revisit", name(5), ""), name(2): ("revisit", name(4), ""), name(3): ("response", None, rows[2][2]),
                    name(4): ("response", None, ""), name(5): ("response", None, tricky)}
    assert found.where("record_type = 'revisit' and target_uri = ''").count() == 1
    assert warc.read_archives(spark, f"{scratch}/archives", payload=False).where("payload is not null").count() == 0


def test_tokens_equal_the_tokenizers_library(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["", None, "<|endoftext|>a<|endoftext|>", " \n\n x\u0085 \x1c y", "don't 12½ x² ǅ İ 𝄞", "é" * 5000, "日本語 text",
           "".join(map(chr, range(1, 0x500)))]
    texts = odd + [r.text for r in spark.read.parquet(f"{data('sf0.001')}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.tokenized(df, bpe.read_vocabulary()).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        back = reference.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())


def test_pipeline_runs_over_odd_rows_and_leaves_only_its_result(spark):
    shared = Path(shared_root(spark).removeprefix("file:"))
    before = set(shared.glob("tidewater/*/*"))
    out = corpus_pipeline.run(spark, data("odd"))
    assert [p.parent.name for p in set(shared.glob("tidewater/*/*")) - before] == ["corpus-pipeline"]
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"] and out.count() > 0


def test_tokens_of_the_mix_are_kept(spark):
    docs = spark.createDataFrame([(1, "the house"), (1, "the house"), (2, None)], "doc_id long, text string")
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = reference.encode("the house", add_special_tokens=False).ids
    assert sorted((r.doc_id, r.n_tokens, r.ids) for r in corpus_pipeline.tokenize(spark, docs, "").collect()) == \
        [(1, len(ids), ids), (1, len(ids), ids), (2, 0, [])]


def test_tokens_leave_a_task_in_small_batches():
    texts = [f"text {i}" for i in range(2500)]
    parts = list(bpe.there_and_back(bpe.read_vocabulary(), [pa.array(texts), pa.array([], pa.string())]))
    assert [len(p) for p in parts] == [1000, 1000, 500]
    assert [r["back"] for p in parts for r in p.to_pylist()] == texts


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, "das Haus", None), (3, "12 %", None), (4, None, None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_language(spark, docs, "").collect()} == {1, 2}


def test_stages_keep_columns_whatever_they_are_called(spark):
    taken = ["copies", "text_sha256", "gone_id", "row", "key", "size", "nth", "digest", "c0"]
    df = spark.createDataFrame([(1, "a b c d e f", "en", "s"), (2, "a b c d e f", "en", "s"), (None, None, None, None)],
                               "doc_id long, text string, lang string, source string") \
        .select("*", *[F.lit(name).alias(name) for name in taken])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = stage(spark, df, "")
        assert df.columns == ["doc_id", "text", "lang", "source", *taken]
        assert {tuple(r[4:]) for r in df.collect()} == {tuple(taken)}
