"""Near copies by a Jaccard self-join of word shingles over token-group matrices.

Links between documents are found exactly, without comparing all pairs:

1. Each document's set of shingles is cut by hash into more parts than two linked
   sets can differ in, so linked sets share a whole part. Sets that share a part
   belong to one family; most sets are alone and drop out here.
2. Families are cut into groups of similar sets. A group stores the union of its
   tokens; a set's overlap with that union bounds its overlap with every member, and
   only groups whose bound reaches the threshold are opened and compared.
3. Links connect sets into components, labelled with their smallest document id.

Equal sets are one set from the start, so any number of copies costs one comparison.
A family larger than ``BLOCK`` sets is compared block against block in separate tasks.
Blocks hold sets of similar size, and those too different in size for a link never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.llm.hashing import Slices, mix
from tickmart.llm.pieces import forget
from tickmart.llm.text import KEY, NO_ID, few_rows, keep_one, sieve, texts
from tickmart.session import cut, new_work_dir

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
BLOCK = 600
LARGE = 4000  # a set of more shingles takes the room of several in a block
GROUP = 32
SAMPLE = 10_000
CLASSES = [1]
while CLASSES[-1] < 2**40:
    CLASSES.append(int(CLASSES[-1] * 1.5) + 1)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words, with A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), "u1")
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[data], [True]))))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, "u8")
    each = Slices(data).hashes(start, end)
    size = min(words, len(each))
    out = np.full(len(each) - size + 1, size, "u8")
    for k in range(size):
        out = mix(out + each[k : k + len(out)])
    return np.unique(out)


def signatures(tokens: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of the parts of a set; any two sets that reach the threshold share one at least.

    Linked sets of a and b tokens differ in at most (100 - percent) / (100 + percent) * (a + b)
    tokens, each in one part. With ``spare`` more parts than that, at least ``spare`` are
    equal. Fewer than ``spare`` parts are smaller than ``least``, so those can be left out:
    parts of few tokens are what unrelated sets share.

    Tokens in ``common`` (sorted) are left out first, as they tie unrelated sets too. Only a
    set that has too little else gives out the parts of all its tokens as well.
    """
    n, out = len(tokens), []
    rare = tokens[common[np.searchsorted(common[:-1], tokens)] != tokens] if len(common) else tokens
    own = int(np.searchsorted(CLASSES, n, "right")) - 1
    for level in range(own, -1, -1):
        if level < own and n * percent >= CLASSES[level + 1] * 100:
            break  # no partner is small enough to be in this class
        top = CLASSES[level + 1] - 1
        differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        if not differ:
            continue  # sets this small are linked only if they are equal
        spare = differ // 2 + 3
        parts = differ + spare
        names = mix(np.arange(parts, dtype="u8") + np.uint64(level << 40))
        for some in (rare, tokens):
            at = ((some >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            bounds = np.searchsorted(at, np.arange(parts + 1, dtype="u8"))
            sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(mix(some))))
            filled = np.diff(bounds)
            least = np.partition(filled, spare - 1)[spare - 1]
            each = mix(sums[bounds[1:]] - sums[bounds[:-1]] + names)
            out.append(each[filled >= (max(least, 1) if some is rare else least)])
            if least or some is tokens:
                break
    return np.unique(np.concatenate(out)) if out else np.zeros(0, "u8")


def common_shingles(rows: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles that at least a thousandth of the texts hold, from a sample.

    They only steer which sets are compared; the links found are the same without them.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for t in b["text"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(shingles(t, words).view("i8"))], ["token"])

    share = int(1_000_000 * min(1.0, SAMPLE / max(1, rows.count())))
    some = rows.where(F.pmod(F.xxhash64("id_"), F.lit(1_000_000)) < share).select("text")
    often = some.mapInArrow(tokens, "token bigint").groupBy("token").count().where(F.col("count") >= max(2, SAMPLE // 1000))
    return np.sort(np.array([r[0] for r in often.select("token").collect()], "i8").view("u8"))


def held_in(tokens: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Places in ``tokens`` (sorted) of those of ``some`` that are there."""
    at = np.searchsorted(tokens[:-1], some)
    return at[tokens[at] == some]


def shared_tokens(sets: list[np.ndarray], second: np.ndarray) -> np.ndarray:
    """Sorted tokens that can be in an overlap: those of several sets or, if there is a second block, of both blocks."""
    first = np.concatenate([np.zeros(0, "u8"), *(s for s, other in zip(sets, second, strict=True) if not other)])
    first.sort()
    if second.any():
        found = [held_in(first, s) for s, other in zip(sets, second, strict=True) if other and len(first)]
        found = np.sort(np.concatenate([np.zeros(0, "u8"), *(first[at] for at in found)]))
    else:
        found = first[1:][first[1:] == first[:-1]]
    return found[np.diff(found, prepend=~found[:1]) != 0]


def linked(sets: list[np.ndarray], second: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` that connect them as all their links would.

    ``second`` marks the sets of a second block; if there are any, only links between
    the blocks are looked for.
    """
    two = second.any()
    shared = shared_tokens(sets, second)
    if not len(shared):
        return []
    columns = [held_in(shared, s) for s in sets]
    near = np.array([len(c) * 100 >= len(s) * percent and len(c) > 0 for c, s in zip(columns, sets, strict=True)])
    near = np.flatnonzero(near)  # no other set has enough in common with any
    if not len(near):
        return []
    size, second = np.array([len(sets[k]) for k in near]), second[near]
    columns = [columns[k] for k in near]
    bounds = np.concatenate(([0], np.cumsum([len(c) for c in columns])))
    column = np.concatenate(columns)

    def overlaps(members: list[int]) -> np.ndarray:
        """Tokens that each set shares with the union of ``members``."""
        union = np.zeros(len(shared), np.int32)
        for m in members:
            union[column[bounds[m] : bounds[m + 1]]] = 1
        return np.add.reduceat(union[column], bounds[:-1])

    parent = list(range(len(near)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    queries = np.flatnonzero(~second)
    members = np.flatnonzero(second) if two else queries
    members = sorted(members.tolist(), key=lambda m: int(columns[m][0]))  # similar sets often share their least hash
    out = []
    for k in range(0, len(members), GROUP):
        group = members[k : k + GROUP]
        open_for = queries[overlaps(group)[queries] * 100 >= size[queries] * percent]
        for m in group if len(open_for) else []:
            both = overlaps([m])[open_for]
            for q in open_for[both * 100 >= (size[open_for] + size[m] - both) * percent].tolist():
                if (a := root(q)) != (b := root(m)):
                    parent[a] = b
                    out.append((int(near[q]), int(near[m])))
    return out


def components(edges: DataFrame) -> DataFrame:
    """The smallest node ``component`` that each node ``a`` of ``edges`` (a, b) is connected with.

    Alternates two steps that hang a node's larger, then its smaller neighbours on the
    smallest one, until every component is a star. Each round is checkpointed.
    """
    same = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := edges.select(same).first()[0]) != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = cut(edges.join(least, "a").where("b <> m").select("b", "m").union(least).toDF("a", "b").distinct())
        before = now
    return edges.select("a", F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def in_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (set_id, family, n_shingles) with the ``block`` of each in its family, and the blocks it may have links in, ``others``.

    Blocks are cut along the sizes of sets. A family's sizes are counted in steps of 5 %,
    so however large it is, few rows tell where each block begins.
    """
    step, room = F.floor(F.log("n_shingles") * 20), F.greatest(F.lit(1.0), F.col("n_shingles") / LARGE)
    steps = sets.groupBy("family", step.alias("step")).agg(F.sum(room).alias("room"))
    family = Window.partitionBy("family")
    steps = steps.select(
        "family", "step", "room", F.sum("room").over(family).alias("all"), F.sum("room").over(family.orderBy("step")).alias("until")
    )
    blocks = F.ceil(F.col("all") / BLOCK)
    place = F.col("until") - F.col("room") * F.pmod(F.xxhash64("set_id"), F.lit(1 << 20)) / (1 << 20)
    block = F.least(F.floor(place / F.col("all") * blocks), blocks - 1).cast("int")
    placed = cut(sets.withColumn("step", step).join(steps, ["family", "step"]).select(*sets.columns, block.alias("block")))

    spans = placed.groupBy("family", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = spans.toDF("family", "other", "low_", "high_")
    meet = F.greatest("low", "low_") * percent <= F.least("high", "high_") * 100
    others = spans.join(other, "family").where(meet).groupBy("family", "block").agg(F.collect_list("other").alias("others"))
    return placed.join(others, ["family", "block"])


def _links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each family, one task per pair of its blocks."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        sets = [shingles(t, words) for t in rows["text"]]
        found = linked(sets, (rows["block"] != rows["i"]).to_numpy(), percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    rows = texts(docs).select(*KEY, "text").where(sieve(members)).join(members, KEY)
    rows = rows.select("set_id", "text", "family", "block", F.explode("others").alias("other"))
    rows = rows.select("set_id", "text", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return rows.groupBy("family", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """An identifier of each set of shingles."""
    return mix(np.array([mix(s).sum(dtype="u8") for s in sets], "u8")).view("i8")


def near_copies(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Per row of ``docs``: ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked when their sets' Jaccard similarity is at least ``percent``
    hundredths. A text without words, like a null one, is linked with nothing. A null id
    counts as the smallest; rows that repeat an id and text are linked like any copies.
    ``component`` tells groups apart that have the same smallest id; it is null without words.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for b in few_rows(batches):
            sets = [shingles(t, words) for t in b["text"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["id_"], b["text_key"], pa.array(sizes), pa.array(set_ids(sets), mask=sizes == 0)],
                ["doc_id", *KEY, "n_shingles", "set_id"],
            )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_rows(batches):
            sets = [s for t in b["text"].to_pylist() if len(s := shingles(t, words))]
            parts = [signatures(s, percent, common).view("i8") for s in sets]
            owners = np.repeat(set_ids(sets), [len(p) for p in parts])
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate([np.zeros(0, "i8"), *parts]))], ["set_id", "part"])

    rows = texts(docs)
    common = common_shingles(rows, words)
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, id_ bigint, text_key bigint, n_shingles bigint, set_id bigint"
    work = new_work_dir(docs.sparkSession, "near-copies")
    rows.mapInArrow(describe, columns).write.parquet(f"{work}/described")
    described = docs.sparkSession.read.parquet(f"{work}/described")

    # sets that share a part hang together by the smallest of them; parts are moved once and never stored
    parts = rows.select("text").mapInArrow(split, "set_id bigint, part bigint")
    least = F.min("set_id").over(Window.partitionBy("part"))
    families = components(parts.select(F.col("set_id").alias("a"), least.alias("b")))
    families = cut(families.toDF("set_id", "family"))

    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(F.struct(*KEY)).alias("first"), F.min("n_shingles").alias("n_shingles"))
    members = in_blocks(families.join(sets, "set_id"), percent).select("first.*", "set_id", "family", "block", "others")
    members.write.parquet(f"{work}/members")  # read back, its size is known: while it is small, texts stay where they are
    members = docs.sparkSession.read.parquet(f"{work}/members")
    joined = components(_links(docs, members, words, percent)).toDF("set_id", "component")
    labels = sets.select("set_id", F.col("first.id_").alias("least")).join(joined, "set_id", "left")
    labels = cut(labels.select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    named = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labels.join(named, "component").select("set_id", "component", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", *KEY, "n_shingles", F.coalesce("component_id", "id_").alias("component_id"), "component"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, of those with the smallest id, for each group of near copies.

    Near copies share four fifths of their runs of five words. A text without words is
    a copy only of rows with its id and text.
    """
    found = near_copies(docs, words=5, percent=80).where("component_id = id_")
    alone = F.when(F.col("component").isNull(), F.struct(*KEY))
    return keep_one(docs, found, "component", alone.alias("alone"))


def near_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document of a corpus belongs to."""
    found = near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))
