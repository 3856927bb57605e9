"""The corpus operators against plain-Python statements of their results, on texts made up here."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tickmart.llm import decontaminate, exact_dedup, language_id, line_dedup, packing, pieces, pii, set_join, suffix_dedup, text, token_counts, warc
from tickmart.session import new_work_dir

WORDS = "the of and Straße été niño word token Line page 7 x".split()
BENCHMARK = [(1, " ".join(f"q{k}" for k in range(20))), (2, "Short item, here"), (3, None), (4, "...")]


def made_up_texts() -> list[str | None]:
    rnd = random.Random(5)

    def prose(n: int) -> str:
        return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))

    base, passage = prose(200), prose(120)
    near = [" ".join([*base.split()[:k], "changed", *base.split()[k + 1 :]]) for k in (20, 90, 150)]
    personal = "a@b.c%x@d.e 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 +1 (301) 555-0346 é a@b.co " + "9" * 40
    return [
        None, "", " \t\n", "...", base, base, base.replace(" ", "  "), *near, *(f"{prose(30)}\n{passage}\n{prose(30)}" for _ in range(4)),
        personal, "x " + BENCHMARK[0][1].upper() + " y", "a short ITEM here", "ab" * 700, "ab" * 450, prose(9000),
        *("\n".join(["A common line of text, long enough " + e, prose(9)]) for e in ("", " ", "\t", "\x0b")), "one", "One", "two words",
    ]


@pytest.fixture(scope="module")
def rows():
    return [(k * 7 % 101, t) for k, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def folder(spark, rows):
    """The texts as tables with columns that clash with the operators' own names."""
    path = new_work_dir(spark, "corpus-test")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for c in ("id_", "text_key", "row", "words", "hash", "lines", "spans"):
        docs = docs.withColumn(c, F.lit("clash"))
    docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = spark.createDataFrame(rows, "page_id bigint, html string").withColumn("url", F.lit("http://made.up/a b\n"))
    pages.write.parquet(f"{path}/pages.parquet")
    return path


def check(df, want):
    assert sorted(tuple(r)[: len(want[0])] for r in df.collect()) == sorted(want)


def test_exact_dedup(spark, folder, rows):
    check(exact_dedup.exact_dedup_report(spark, folder), brute.exact_groups(rows))


def test_line_dedup(spark, folder, rows):
    check(line_dedup.line_dedup_report(spark, folder), brute.dedup_lines(rows))


def test_line_dedup_does_not_depend_on_batches(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    one, many = (sorted(map(tuple, line_dedup.dedup_lines(docs, batches=b).collect())) for b in (1, 7))
    assert one == many


def test_decontamination(spark, folder, rows):
    check(decontaminate.decontamination_report(spark, folder), brute.contamination(rows, BENCHMARK))


def test_personal_data(spark, folder, rows):
    check(pii.pii_report(spark, folder), brute.personal_data(rows))


def test_reliable_labelers_are_told_from_a_random_one():
    # made-up votes: two labelers agree with the truth nine times in ten, the third guesses
    rnd, counts = random.Random(1), defaultdict(int)
    for _ in range(4000):
        truth = rnd.choice((1, -1))
        good = [truth if rnd.random() < 0.9 else -truth for _ in range(2)]
        counts["card", *good, rnd.choice((1, -1))] += 1
    reliability, truth = pii.estimate_reliabilities(counts)
    assert min(reliability[:2]) > 0.75 > 0.65 > reliability[2]
    assert truth["card", 1, 1, -1] > 0.8 > 0.2 > truth["card", -1, -1, 1]


def test_near_copies(spark, folder, rows):
    want = brute.near_copies(rows)
    assert len({w[2] for w in want}) < len({t for _, t in rows}) - 2  # there are links between different texts
    check(set_join.near_copy_report(spark, folder), want)


def test_near_copies_in_a_family_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 8)
    rnd = random.Random(8)
    base = [f"w{k}" for k in range(90)]
    rows = []
    for k in range(60):  # up to four words changed: some pairs are linked, some are not
        own = list(base)
        for _ in range(rnd.randrange(5)):
            own[rnd.randrange(90)] = f"n{rnd.randrange(10**6)}"
        rows.append((k, " ".join(own)))
    found = set_join.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    check(found.select("doc_id", "n_shingles", "component_id"), brute.near_copies(rows))


def test_a_small_piece_cache_stays_small_and_gives_the_same_tokens():
    texts = [" ".join(f"{a}{b}" for a in WORDS) for b in "abcdefgh"]
    few, many = (pieces.PieceEncoder(pieces.tokenizer_path("word_bpe_49k.json"), cached) for cached in (5, 1000))
    for t in texts:
        assert few.encode(t) == many.encode(t)
        assert len(few.ids) <= 5 < len(many.ids)


def test_comparing_large_unrelated_sets_takes_little_more_memory_than_they_do():
    rnd = np.random.default_rng(5)
    sets = [np.sort(rnd.integers(0, 2**64, 5000, "u8")) for _ in range(300)]
    sets[200] = np.sort(np.concatenate((sets[10][:4600], sets[200][:400])))
    for second, want in ((np.zeros(300, bool), {10, 200}), (np.arange(300) >= 150, {10, 200}), (np.arange(300) >= 250, set())):
        tracemalloc.start()
        found = set_join.linked(sets, second, 80)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert {k for link in found for k in link} == want
        assert peak < 2.5 * sum(s.nbytes for s in sets)


def test_blocks_meet_if_their_sets_may_be_linked_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 10)
    sizes = [*range(20, 320, 3), *[50] * 40]
    sets = spark.createDataFrame([(k, k % 2, n) for k, n in enumerate(sizes)], "set_id bigint, family bigint, n_shingles bigint")
    rows = set_join.in_blocks(sets, 80).collect()
    assert len(rows) == len(sizes)
    for a in rows:
        for b in rows:
            if a["family"] == b["family"] and 100 * min(a["n_shingles"], b["n_shingles"]) >= 80 * max(a["n_shingles"], b["n_shingles"]):
                assert b["block"] in a["others"]
    least, most = (f(rows, key=lambda r: r["n_shingles"]) for f in (min, max))
    assert most["block"] not in least["others"]


def test_the_near_copy_stage_drops_a_copy_with_a_sixth_more_text(spark):
    words = [f"w{k}" for k in range(460)]
    rows = [(1, " ".join(words[:400])), (2, " ".join(words)), (3, " ".join(words[200:]))]
    kept = set_join.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_part_and_unrelated_ones_do_not(percent):
    rnd = np.random.default_rng(4)
    passage = np.unique(rnd.integers(0, 2**64, 30, "u8"))
    seen = []
    for n in [*range(1, 60), *range(60, 3000, 97)]:
        a = np.unique(np.concatenate((passage[: n // 3], rnd.integers(0, 2**64, n - n // 3, "u8"))))
        n = len(a)
        gone = n * (100 - percent) // 100  # as many as may go, or be added
        fewer, more = rnd.permutation(a)[gone:], rnd.integers(0, 2**64, n * 100 // percent - n, "u8")
        for common in (passage[:0], passage, np.unique(np.concatenate((passage, a[::2]))), a):
            parts = set_join.signatures(a, percent, common)
            for b in (np.sort(fewer), np.unique(np.concatenate((a, more)))):
                assert len(a) == len(b) or np.isin(parts, set_join.signatures(b, percent, common)).any()
        if n >= 60:
            seen.append(set_join.signatures(a, percent, passage))
    assert len(np.unique(np.concatenate(seen))) == sum(map(len, seen))


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, set_join.drop_near_copies])
def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(spark, drop):
    one, two, three = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (1, one.replace(" ", "  ")), (2, one), (1, two), (None, two), (None, two), (None, two.replace(" ", "\n")), (None, three), (4, "."), (4, ".")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("more", F.create_map(F.lit("k"), F.lit(1)))
    kept = drop(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"].split()[0]) for r in kept) == [(0, "b0"), (0, "c0"), (1, "a0"), (4, ".")]
    assert all(r["more"] == {"k": 1} for r in kept)


def test_a_sieve_holds_back_most_rows_that_a_join_would_drop(spark):
    rows = spark.range(20_000).select(F.col("id").alias("id_"), (F.col("id") * 7).alias("text_key"))
    left = {r[0] for r in rows.where(text.sieve(rows.where("id_ % 50 = 0"))).select("id_").collect()}
    assert left >= set(range(0, 20_000, 50)) and len(left) < 2_500
    assert rows.where(text.sieve(rows.where("false"))).count() == 0


def test_only_rows_that_may_be_dropped_are_shuffled(spark):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    kept = text.keep_rows(docs, text.texts(docs).where("doc_id % 100 > 0"))
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == [k for k in range(5_000) if k % 100]
    moved = kept._jdf.queryExecution().optimizedPlan().toString().split("Union")[1].split("Join")[0]
    assert "Filter NOT" in moved  # the rows surely kept pass a filter, not a join


def test_repeated_passages(spark, folder, rows):
    want = brute.remove_repeats(rows)
    assert sum(w[3] for w in want) > 6
    check(suffix_dedup.suffix_dedup_report(spark, folder), want)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"aab\x00z\xff"])
def test_suffix_array_is_the_sorted_order(alphabet):
    rnd = random.Random(3)
    for n in range(60):
        text = bytes(rnd.choice(alphabet) for _ in range(n)) * rnd.choice((1, 3))
        assert suffix_dedup.suffix_array(np.frombuffer(text, "u1")).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_archives_round_trip(spark, folder, rows):
    check(warc.warc_report(spark, folder), brute.archive(rows))


def test_an_archive_starts_with_its_dictionary_and_gives_back_its_records():
    page = {"page_id": 1, "response_id": 1, "url": "http://made.up/", "payload": b"<p>text</p>" * 50, "size": 550, "digest": "00" * 20}
    data = warc.archive_bytes([warc.record_bytes(page | {"page_id": k}) for k in range(300)])
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    assert [int(h["X-Page-ID"]) for h, _ in warc.read_archive(data)] == list(range(300))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_tokenizers_own_ids(name):
    rnd = random.Random(3)
    parts = ["a", "B", "é", " ", "  ", "\n", "\x1c", "\x85", "　", ".", ",", "'s", "'", "!", "9", "12", "<|endoftext|>", "Σ", "ß", "İ", "日本", "🙂", "̈", " the", "\x00", "²"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(14))) for _ in range(5000)]
    enc = pieces.PieceEncoder(pieces.tokenizer_path(name))
    for text, want in zip(texts, enc.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(enc.encode(text), "<u4").tolist() == want.ids, text


def test_token_counts_come_from_the_cache_the_second_time(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    enc = pieces.encoder("byte_bpe_50k.json").tokenizer
    want = [(i, len((t or "").encode()), len(enc.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    cache = f"{new_work_dir(spark, 'cache-test')}/cache"
    for _ in range(2):
        check(token_counts.token_counts(docs, "byte_bpe_50k.json", cache), want)
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})


def test_packing_places_every_token_once(spark, folder, rows):
    enc = pieces.encoder("word_bpe_49k.json").tokenizer
    want, places = [], defaultdict(list)
    for i, t in rows:
        ids = [*enc.encode(t or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            want.append((i, k, at, len(part), zlib.crc32(part.tobytes())))
    found = packing.packing_report(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))])
        assert [o for o, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(places) == -(-sum(w[3] for w in want) // 4096)


def test_sum_of_squares_leaves_almost_nothing_unfilled():
    sizes = np.sort(np.random.default_rng(1).integers(1, 900, 3000))[::-1]
    sequence, _ = packing.pack(sizes, 1000)
    assert sequence.max() + 1 <= 1.03 * sizes.sum() / 1000 + 1


def test_held_out_documents_get_their_language(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    found = language_id.identify_languages(docs, language_id.profiles_of(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    tested = found.where(language_id.held_out(F.col("doc_id")))
    assert tested.where("lang = lang_pred").count() >= 0.95 * tested.count() > 0


def test_a_text_without_letters_has_no_language(spark, folder, rows):
    none = {i for i, t in rows if not any(c.isalpha() for c in t or "")}
    found = language_id.language_report(spark, folder).collect()
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == none


def test_every_language_is_learned_however_many_there_are(spark):
    labelled = spark.range(100_001).select(F.col("id").alias("id_"), F.lit("a").alias("text"), F.col("id").cast("string").alias("lang"))
    assert len(language_id.learn_profiles(labelled, size=1)) == 100_001


def test_texts_with_letters_stay_in_a_corpus_without_labels(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in language_id.drop_unidentified(docs).collect()}
    assert kept == {i for i, t in rows if any(c.isalpha() for c in t or "")}


REPORTS = [
    exact_dedup.exact_dedup_report, line_dedup.line_dedup_report, decontaminate.decontamination_report, pii.pii_report,
    set_join.near_copy_report, suffix_dedup.suffix_dedup_report, warc.warc_report, token_counts.token_count_report,
    packing.packing_report, language_id.language_report,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_empty_tables_and_null_or_repeated_ids(spark, report, tmp_path_factory):
    text = "some words that are long enough to be a line of text " * 12
    for n, rows in enumerate(([], [(None, None), (None, text), (1, text), (1, text), (1, None)])):
        path = f"{new_work_dir(spark, 'odd-test')}/{n}"
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{path}/documents.parquet")
        docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"), F.lit(None).cast("string").alias("url")).write.parquet(f"{path}/pages.parquet")
        docs.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{path}/benchmark.parquet")
        assert report(spark, path).count() == len(rows)


def test_pipeline_stages_keep_columns_and_good_documents(spark, folder, rows):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = {r["doc_id"] for r in out.collect()}
    groups = brute.near_copies(rows, words=5, percent=80)
    assert kept["exact_dedup"] == {g[0] for g in brute.exact_groups(rows) if g[3]}
    assert kept["near_dedup"] == {i for i, _, c in groups if i == c}
    assert kept["decontaminate"] == {c[0] for c in brute.contamination(rows, BENCHMARK) if not c[5]}


def test_passages_on_both_sides_of_the_shortest_repeat(spark):
    rnd = random.Random(12)

    def noise(n):
        return "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz     ", k=n))

    rows = []
    for size in (300, 399, 400, 401, 800):
        passage = noise(size)
        rows += [(len(rows) + k, f"<{k}{noise(500)}{k}{passage}{k}{noise(500)}>") for k in range(3)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    check(found.withColumn("kept", F.sha2("kept", 256)), brute.remove_repeats(rows))
    assert [r["n_removed"] for r in found.orderBy("doc_id").collect()] == [n for n in (0, 0, 400, 401, 800) for _ in range(3)]


def test_a_passage_that_lies_where_a_very_long_text_is_cut(spark):
    rnd = random.Random(13)
    text = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz     ", k=1_300_000))
    rows = [(1, text)]
    for k, at in enumerate(range(2**20 - 2250, 2**20 + 3000, 1000)):  # passages before, across and after the first MiB
        rows.append((k + 2, f"{k}{text[at : at + 500]}{k}"))
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    check(found.withColumn("kept", F.sha2("kept", 256)), brute.remove_repeats(rows))


def test_large_batches_are_worked_on_in_parts():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(at, at + size))}) for at, size in ((0, 2500), (2500, 0), (2500, 3))]
    parts = list(text.few_rows(iter(batches)))
    assert [p.num_rows for p in parts] == [1000, 1000, 500, 3]
    assert [n for p in parts for n in p["n"].to_pylist()] == list(range(2503))
