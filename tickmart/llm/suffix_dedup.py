"""Removal of long repeated passages by suffix sorting.

A passage of at least ``size`` bytes that occurs twice anywhere in the corpus is
removed wherever it stands. Suffixes that can share such a passage are brought
together without sorting the whole corpus in one place:

1. Every window of ``size`` bytes is assigned to the smallest n-gram hash in it, its
   anchor. Equal windows have equal anchors at equal places, so each anchor's
   windows, one segment of text, only have to be compared with those of equal anchors.
2. Equal segments are counted; repeated ones are repeated as a whole, and an anchor
   that occurs once is unique. What is left are the edges of repeated passages.
3. Those segments are suffix-sorted in two stages: only suffixes smaller than their
   successors are sorted, the others are induced from them by bucket scans.
   Neighbours in suffix order with a common prefix of ``size`` bytes are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.hashing import Slices
from tickmart.llm.text import KEY, texts
from tickmart.session import cut, new_work_dir

SIZE = 400
GRAM = 64
PIECE = 1 << 20
SORT_BYTES = 1 << 20


def segments(data: bytes, size: int = SIZE) -> Iterator[tuple[int, int, int, int]]:
    """Each anchor's windows in ``data``: (first window, last window, anchor hash, text hash).

    Long texts are taken in pieces that overlap by a window, so memory stays bounded.
    """
    span = size - GRAM + 1  # n-grams in a window
    for at in range(0, len(data) - size + 1, PIECE):
        piece = np.frombuffer(data[at : at + PIECE + size - 1], "u1")
        grams = Slices(piece).windows(GRAM)
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="u8")  # the first of equal hashes
        padded = np.full(-(-len(order) // span) * span, np.iinfo("u8").max, "u8")
        padded[: len(order)] = order
        blocks = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(piece) - size + 1
        anchor = np.minimum(behind[:windows], ahead[span - 1 : span - 1 + windows]) & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        last = np.append(first[1:], windows) - 1
        hashes = grams[anchor[first]].view("i8").tolist()
        for a, b, h in zip(first.tolist(), last.tolist(), hashes, strict=True):
            text = hashlib.blake2b(data[at + a : at + b + size], digest_size=8).digest()
            yield at + a, at + b, h, int.from_bytes(text, "little", signed=True)


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as an integer that sorts as they do."""
    padded = np.concatenate((text, np.zeros(8, "u1"))).astype("u8")
    out = np.zeros(len(text), "u8")
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(text)]
    return out


def suffix_array(text: np.ndarray, depth: int = SIZE) -> np.ndarray:
    """Start of each suffix of ``text`` in the order of their first ``depth`` bytes at least."""
    if not (n := len(text)):
        return np.zeros(0, np.int64)
    run = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    following = np.append(text[run[1:]], 0)
    smaller = np.repeat((text[run] < following) & (np.arange(len(run)) < len(run) - 1), np.diff(np.append(run, n)))

    # stage one: sort the suffixes that are smaller than their successors, 8 bytes at a time
    words = np.concatenate((_words(text), np.zeros(depth + 8, "u8")))
    order = np.flatnonzero(smaller)
    order = order[np.argsort(words[order], kind="stable")]
    tie = np.concatenate(([False], words[order[1:]] == words[order[:-1]]))[: len(order)]  # equal to the one before so far
    for at in range(8, depth, 8):
        here = np.flatnonzero(tie | np.append(tie[1:], False))
        if not len(here):
            break
        key, same = words[order[here] + at], tie[here]
        differs = same & np.concatenate(([False], key[1:] != key[:-1]))
        if differs.any():
            group = np.cumsum(~same)
            moved = np.isin(group, group[differs])
            place = here[moved]
            new = np.lexsort((key[moved], group[moved]))
            order[place] = order[place][new]
            key[moved] = key[moved][new]
            tie[here] = same & np.concatenate(([False], key[1:] == key[:-1]))

    # stage two: scan the buckets of first bytes upwards; each suffix places its predecessor
    starts = np.searchsorted(text[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = []
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[text[level] == byte]
        bucket.append(order[starts[byte] : starts[byte + 1]])
        done = np.concatenate(bucket)
        out.append(done)
        before = done[done > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_windows(parts: list[bytes], size: int = SIZE) -> list[np.ndarray]:
    """For each text, whether the window of ``size`` bytes from each position on also starts elsewhere in ``parts``."""
    lengths = np.array([len(p) for p in parts])
    text = np.frombuffer(b"".join(parts), "u1")
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    order = suffix_array(text, size)
    order = order[left[order] >= size]
    words = _words(text)
    pair = np.arange(len(order) - 1)
    for at in [*range(0, size - 8, 8), size - 8]:
        pair = pair[words[order[pair] + at] == words[order[pair + 1] + at]]
    found = np.zeros(len(text), bool)
    found[order[pair]] = found[order[pair + 1]] = True
    return np.split(found, np.cumsum(lengths)[:-1])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted segment."""
    for b in batches:
        for row in b.to_pylist():
            data = row["text"].encode("utf-8", "surrogatepass")
            w = row["wanted"]
            columns = [[row[k]] * len(w) for k in KEY] + [[x["anchor"] for x in w], [x["first"] for x in w]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array([data[x["first"] : x["last"] + SIZE] for x in w], pa.binary())],
                [*KEY, "anchor", "first", "part"],
            )


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of the segments of a partition, which come in the order of their anchors."""

    def ranges(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for row, repeats in zip(rows, repeated_windows([r["part"] for r in rows]), strict=True):
            edge = np.flatnonzero(np.diff(np.concatenate(([0], repeats.view("i1"), [0]))))
            out += [(row["id_"], row["text_key"], row["first"] + a, row["first"] + b - 1 + SIZE) for a, b in edge.reshape(-1, 2).tolist()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(4)], [*KEY, "start", "end"])

    rows, held = [], 0
    for b in batches:
        for row in b.to_pylist():
            if held >= SORT_BYTES and row["anchor"] != rows[-1]["anchor"]:
                yield ranges(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row["part"])
    if rows:
        yield ranges(rows)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (id_, text_key, start, end) that together cover every repeated window of ``SIZE`` bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, text in enumerate(b["text"].to_pylist()):
                if found := list(segments(text.encode("utf-8", "surrogatepass"))):
                    key = [pa.array([b[k][i].as_py()] * len(found), pa.int64()) for k in KEY]
                    yield pa.RecordBatch.from_arrays([*key, *(pa.array(c, pa.int64()) for c in zip(*found, strict=True))], [*KEY, "first", "last", "anchor", "same"])

    columns = "id_ bigint, text_key bigint, first bigint, last bigint, anchor bigint, same bigint"
    path = f"{new_work_dir(docs.sparkSession, 'suffix-dedup')}/segments"
    texts(docs).select(*KEY, "text").mapInArrow(find, columns).write.parquet(path)
    every = docs.sparkSession.read.parquet(path)

    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = cut(every.join(anchors, "anchor", "left_semi"))  # an anchor that occurs once has unique windows
    distinct = shared.groupBy("anchor", "same").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in (*KEY, "first", "last"))
    )
    whole = shared.join(distinct.where("n > 1").select("anchor", "same"), ["anchor", "same"], "left_semi")
    whole = whole.select(*KEY, F.col("first").alias("start"), (F.col("last") + SIZE).alias("end"))

    mixed = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    mixed = distinct.join(mixed.where("kinds > 1 AND least = 1").select("anchor"), "anchor", "left_semi")
    wanted = mixed.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("wanted"))
    parts = texts(docs).select(*KEY, "text").join(wanted, KEY).mapInArrow(
        _cut_out, "id_ bigint, text_key bigint, anchor bigint, first bigint, part binary"
    )
    parts = parts.repartition("anchor").sortWithinPartitions("anchor")
    return whole.unionByName(parts.mapInArrow(_sorted_out, "id_ bigint, text_key bigint, start bigint, end bigint"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without the bytes that a repeated passage of ``SIZE`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the bytes
    ``kept``. A null text is empty; null and repeated ids are rows like any other, so
    rows that repeat a long text lose all of it.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, ranges in zip(b["text"].to_pylist(), b["ranges"].to_pylist(), strict=True):
                data, kept, at, spans = text.encode("utf-8", "surrogatepass"), [], 0, 0
                end = -1
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    if r["start"] > end:
                        kept.append(data[at : r["start"]])
                        spans += 1
                    at = end = max(end, r["end"])
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), spans, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], *(pa.array([x[k] for x in out], t) for k, t in enumerate(kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    ranges = repeated_ranges(docs).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    rows = texts(docs).join(ranges, KEY, "left").select("doc_id", "text", "ranges")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def suffix_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document of a corpus is repeated elsewhere, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
