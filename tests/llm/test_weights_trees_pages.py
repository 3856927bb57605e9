"""Resampling, the prefix tree and main text extraction against plain-Python statements of their results."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tickmart.llm import folds, main_text, prefix_trie, resample
from tickmart.llm.crc import crc32_slices


def test_crc_of_slices_equals_the_library():
    rnd = random.Random(1)
    data = rnd.randbytes(9000)
    starts = [rnd.randrange(8999) for _ in range(2000)]
    ends = [min(9000, s + rnd.choice((1, 2, 3, 5, 255, 256, 257, 512, 513, 8000))) for s in starts]
    got = crc32_slices(np.frombuffer(data, "u1"), np.array(starts), np.array(ends))
    assert got.tolist() == [zlib.crc32(data[s:e]) for s, e in zip(starts, ends)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, longest):
    rnd = random.Random(2)  # made-up texts: some lean towards the target's words
    vocabulary = "the OF été x9a cat".split(), "dog Ünit the".split()
    texts = [" ".join(rnd.choice(vocabulary[k % 3 == 0]) + rnd.choice("ab,") for _ in range(rnd.randrange(60))) for k in range(80)]
    rows = list(enumerate([None, "", " ,. ", "w" * 700, "a" * 300 + " " + "b" * 256, *texts, texts[3], texts[3]]))
    target = ["the cat, the cat", None, "of x9a"]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit("clash") for c in ("weight", "bucket", "score", "down")})
    got = resample.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=25, longest=longest, buckets=500)
    assert sorted(tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()) == sorted(
        brute.resampled(rows, target, 25, longest, 500)
    )


def test_resampling_prefers_texts_like_the_target(spark):
    rows = [(k, ("alpha beta " if k % 4 == 0 else "gamma delta ") * 30) for k in range(200)]
    target = spark.createDataFrame([("alpha beta alpha",)], "text string")
    drawn = resample.resample(spark.createDataFrame(rows, "doc_id bigint, text string"), target, percent=25).where("rank IS NOT NULL")
    assert {r["doc_id"] for r in drawn.collect()} == set(range(0, 200, 4))


def test_resampling_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample.resample(empty, empty).collect() == []


def made_up_turns():
    """Invented chat turns: copies, shared openings, null and repeated turns, and texts that differ in role only."""
    rnd = random.Random(4)
    rows = []
    for conv in range(60):
        length = rnd.randrange(1, 9)
        seed = rnd.choice((1, 2, conv))
        rows += [(conv * 3 - 20, t if t else None, "ab"[t % 2], f"turn {seed} {t} é" if t % 3 else None) for t in range(length)]
    return [*rows, rows[5], rows[5], (500, 1, "a", "x"), (501, 1, "ax", ""), (502, 1, None, "ax")]


@pytest.mark.parametrize("head", [0, 4])
def test_prefix_tree(spark, head):
    rows = made_up_turns()

    def recipe(conv):
        return conv - conv % 6, zlib.crc32(str(conv).encode()) % (head + 1)

    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = turns.withColumns({c: F.lit("clash") for c in ("ref", "k", "print", "depth")}).repartition(5)
    recipes = spark.createDataFrame([(c, *recipe(c)) for c in {r[0] for r in rows}], "conv_id bigint, base_id bigint, head bigint")
    got = prefix_trie.prefix_trie(turns, recipes if head else None)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute.prefix_nodes(rows, recipe)))


def test_prefix_tree_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []


def test_a_group_is_folded_over_many_partitions(spark):
    rows = [(g, k, 1) for g, n in ((1, 3), (2, 5000), (3, 4)) for k in range(n)]
    df = spark.createDataFrame(rows, "g bigint, k bigint, v bigint").repartition(7)
    got = folds.running_fold(df, "g", [F.col("k")], ["v"], lambda a, b: (a[0] + b[0],))
    assert sorted(map(tuple, got.collect())) == [(g, k, k + 1) for g, k, _ in rows]


S = "A sentence of the story goes on for a while, with commas and words."
PAGES = {  # made-up pages
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>{S * 9}</div><main><article>"
        f"<header><h1>Title</h1></header><p>{S}<p>{S} <a href=q>More</a>&amp;&lt;b&gt;<ul><li>One<li>Two\n\n two</ul><form>{S}</form><script>'<p>x'</script>"
        f"</article><section id=comments><p>{S * 9}</p></section></main><aside>{S}</aside><footer>{S * 9}</footer>",
        ["Title", S, f"{S} More&<b>", "One", "Two two"],
    ),
    "without semantic tags": (
        f"<div><a href=/>Home</a> <a href=/a>News</a></div><div><div><h2>Title</h2><div>{S}{S}</div><div>{S}<br>{S}</div><div>Short.</div></div>"
        "<div><ul><li><a href=1>One other story</a></li><li><a href=2>Another story</a></li></ul></div></div><div>Now <a href=/t>Terms</a></div>",
        ["Title", S + S, f"{S} {S}", "Short."],
    ),
    "two parts": (f"<body><div><div><p>{S * 3}</p><p>{S}</p></div><div><p>{S}</p><p>{S * 2}</p></div></div>", [S * 3, S, S, S * 2]),
    "article shorter than the footer": (f"<article><h1>Of.</h1><p><b>Hi.<br><p>You.</article><footer>{S}</footer>", ["Of.", "Hi.", "You."]),
    "plain text": ("a &amp;\n b < c", ["a & b < c"]),
    "nothing but a menu": ("<body><nav>Home</nav>", []),
    "broken": (f"<article><p class='x>{S}</p><p>{S}</article><!-- never closed <p>{S}", [S, S]),
}


@pytest.mark.parametrize("kind", PAGES)
def test_main_text(kind):
    html, lines = PAGES[kind]
    assert main_text.main_text(html).split("\n") == (lines or [""])


def test_main_text_of_a_table(spark):
    rows = [(1, None, None), (None, "u", ""), *((k, "u", html) for k, (html, _) in enumerate(PAGES.values()))] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    got = main_text.extract(pages).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, u, main_text.main_text(h))) for i, u, h in rows)


def test_broken_markup_takes_time_in_proportion_to_its_length():
    rnd = random.Random(3)
    parts = "<p> </p> <b> <div> text &amp; &#x0; <![foo[ <!-- --> <? <table> <td> <script> </script> <a\thref='x> \" < </ > <li> </ul> <br/>".split(" ")
    for _ in range(3000):
        main_text.main_text("".join(rnd.choices(parts, k=20))).encode()
    for part in ("<!--", "<a ", "<", "<b>x", "<div><b>", "<p>", "&", "<a '"):
        main_text.main_text(part * 50_000)
