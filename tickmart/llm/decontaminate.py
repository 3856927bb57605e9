"""Benchmark decontamination: find test passages in training text and take them out.

The benchmark's n-grams are hashed into a small set that every executor holds. The
scan of the corpus looks up n-grams in it at regular steps, close enough that
every occurrence of a test window holds one of them, and compares the few hits
with the whole window word by word, so a hash collision never marks a document.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.text import KEY, ascii_lower, keep_rows, texts
from tickmart.session import cut

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 4
# 16 bytes each: the set stays under 32 MB on every executor
MAX_BROADCAST_GRAMS = 2_000_000


def _words(text):
    """Runs of digits, letters and characters outside ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(text), NO_WORD), "")


def _gram(length: int) -> tuple[int, int]:
    """Words in a looked-up n-gram, and the step between them, for windows of ``length`` words."""
    gram = min(GRAM, length)
    return gram, length - gram + 1


def _gram_hash(words, at, gram: int):
    return F.xxhash64(*[words[at + k] for k in range(gram)])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each window of each item; an item with fewer words is one shorter window."""
    items = benchmark.select("item_id", _words(F.coalesce(F.col("text"), F.lit(""))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    rows = items.select("item_id", "words", length.alias("length"), F.explode(starts).alias("at"))
    rows = rows.select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
    return rows.distinct()


def _found(words: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Where in ``words`` the windows of ``length`` words occur, with the item of each."""
    gram, step = _gram(length)
    grams = cut(
        windows.where(F.col("length") == length)
        .select("item_id", "window", F.explode(F.sequence(F.lit(0), F.lit(step - 1))).alias("offset"))
        .withColumn("gram", _gram_hash(F.col("window"), F.col("offset"), gram))
    )
    known = grams.select("gram").distinct()
    if known.count() <= MAX_BROADCAST_GRAMS:
        known = F.broadcast(known)
    # every window of `length` words holds one n-gram whose position is a multiple of `step`
    last = F.floor((F.size("words") - gram) / step).cast("int")
    looked_up = F.transform(F.sequence(F.lit(0), last), lambda i: _gram_hash(F.col("words"), i * step, gram))
    looked_up = F.when(F.size("words") >= length, looked_up)
    from_ = F.greatest(F.col("at") - (step - 1), F.lit(0))
    near = (
        # an inner explode would first filter on its input, and so find all words twice
        words.select(*KEY, "words", F.posexplode_outer(looked_up).alias("at", "gram"))
        .join(known, "gram", "left_semi")
        .select(*KEY, "gram", (F.col("at") * step).alias("at"), "words")
        .select(*KEY, "gram", "at", from_.alias("from"), F.slice("words", from_ + 1, F.lit(length + step - 1)).alias("near"))
    )
    at = F.col("at") - F.col("offset")
    return (
        near.join(grams, "gram").withColumn("at", at)
        .where((F.col("at") >= F.col("from")) & (F.slice("near", F.col("at") - F.col("from") + 1, F.lit(length)) == F.col("window")))
        .select(*KEY, "item_id", "at", F.lit(length).alias("length"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``n_words``, the positions ``hit`` and the ``items`` whose windows occur.

    A null text, like a text without words, has none and hits nothing. Rows that
    repeat id and text get the same result.
    """
    windows = cut(benchmark_windows(benchmark, window))
    sizes = [r["length"] for r in windows.select("length").distinct().collect()]
    words = texts(docs).select("doc_id", *KEY, _words(F.col("text")).alias("words"))
    counts = words.select("doc_id", *KEY, F.size("words").cast("bigint").alias("n_words"))
    if not sizes:
        none = F.array().cast("array<int>"), F.array().cast("array<string>")
        return counts.withColumns({"hit": none[0], "items": none[1]})

    found = functools.reduce(DataFrame.unionByName, [_found(words, windows, n) for n in sorted(sizes)])
    hits = (
        found
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.struct("at", "length")).alias("at"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .select(*KEY, "items", F.array_distinct(F.flatten(F.transform("at", lambda x: F.sequence(x["at"], x["at"] + x["length"] - 1)))).alias("hit"))
    )
    return counts.join(hits, KEY, "left").select(
        "doc_id", *KEY, "n_words",
        F.coalesce("hit", F.array().cast("array<int>")).alias("hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(hits: DataFrame):
    """At least a twentieth of the document's words lie in benchmark windows."""
    return (F.size("hit") > 0) & (20 * F.size("hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated documents."""
    hits = benchmark_hits(docs, benchmark, window)
    return keep_rows(docs, hits.where(~is_contaminated(hits)))


def decontamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document of a corpus repeats the benchmark, and which items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    hits = benchmark_hits(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )
