"""The tree of beginnings that conversations share, also when they are rebuilt from parts.

A recipe says how a conversation is rebuilt: the head of a base conversation, then its
own turns after a head of the same length. Every run of turns has a fingerprint, and
the fingerprint of two runs in a row follows from theirs and their lengths. So all
beginnings of rebuilt conversations are told apart by combining stored fingerprints
of heads and tails; texts are neither moved nor joined. Conversations share a node of
the tree if their fingerprints are equal, and each group is checked to agree in its
last turn and in its parent, which by induction proves that all its turns are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.folds import running_fold
from tickmart.llm.text import NO_ID
from tickmart.session import cut

PRIME = 2**127 - 1
FACTOR = int.from_bytes(hashlib.sha256(b"turns").digest()[:15])
_UNDO = pow(FACTOR, -1, PRIME)
NODE = ["depth", "print"]
EMPTY = bytes(16)
_PIECE_BITS = 10


def join_runs(a: tuple[int, bytes], b: tuple[int, bytes]) -> tuple[int, bytes]:
    """Length and fingerprint of run ``a`` followed by run ``b``."""
    value = int.from_bytes(a[1]) * pow(FACTOR, b[0], PRIME) + int.from_bytes(b[1])
    return a[0] + b[0], (value % PRIME).to_bytes(16)


def _turns(conversations: DataFrame, seed: int) -> DataFrame:
    """Every turn with ``ref``, the identifier of its role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.lit(f"{seed}:"), F.length(role).cast("string"), F.lit(":"), role, text)
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv_id"), "turn",
        F.substring(F.unhex(F.md5(content)), 1, 15).alias("ref"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        content.alias("content"),
    )


def turn_references(conversations: DataFrame) -> DataFrame:
    """Turns under identifiers that are verified to name one role and text each."""
    seed = 0
    while True:
        turns = _turns(conversations, seed)
        stored = turns.groupBy("ref").agg(F.min("content").alias("a"), F.max("content").alias("b"))
        if stored.where("a != b").isEmpty():
            return turns.drop("content")
        seed += 1


def _seam(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Swap the own head in each beginning's fingerprint for the base's, and add the parent's fingerprint."""
    for b in batches:
        prints, parents = [], []
        for value, ref, after, base, own in zip(*(b[c].to_pylist() for c in ("print", "ref", "after", "base_print", "own_print"))):
            value = int.from_bytes(value)
            if after:
                swap = int.from_bytes(base or b"") - int.from_bytes(own or b"")
                value = (value + swap * pow(FACTOR, after, PRIME)) % PRIME
            prints.append(value.to_bytes(16))
            parents.append(((value - int.from_bytes(ref)) * _UNDO % PRIME).to_bytes(16))
        yield pa.RecordBatch.from_arrays(
            [b["conv_id"], b["depth"], pa.array(prints, pa.binary()), pa.array(parents, pa.binary()), b["ref"], b["n_bytes"]],
            ["conv_id", *NODE, "parent", "ref", "n_bytes"],
        )


def rebuilt_beginnings(turns: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per conversation and beginning of it, the empty one included, with its fingerprint."""
    one = turns.withColumns({"k": F.lit(1).cast("bigint"), "print": F.col("ref")})
    own = cut(running_fold(one, "conv_id", [F.col("turn"), F.col("ref")], ["k", "print"], join_runs).drop("turn"))
    kept = ["print", "ref", "n_bytes"]
    heads = cut(
        own.withColumnRenamed("conv_id", "base_id")
        .join(recipes, "base_id").where("k <= head").select("conv_id", F.col("k").alias("depth"), *kept)
    )
    seams = (
        recipes
        .join(heads.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("base")), "conv_id", "left")
        .join(own.select("conv_id", F.col("k").alias("head"), F.col("print").alias("own_print")), ["conv_id", "head"], "left")
        .select("conv_id", "head", F.coalesce("base.depth", F.lit(0)).alias("cut_at"), F.col("base.print").alias("base_print"), "own_print")
    )
    after = F.col("k") - F.col("head")
    tails = own.join(seams, "conv_id").where("k > head").select(
        "conv_id", (F.col("cut_at") + after).alias("depth"), *kept, after.alias("after"), "base_print", "own_print"
    )
    none = F.lit(None).cast("binary")
    placed = heads.select("*", F.lit(0).cast("bigint").alias("after"), none.alias("base_print"), none.alias("own_print")).unionByName(tails)
    placed = placed.mapInArrow(_seam, "conv_id bigint, depth bigint, print binary, parent binary, ref binary, n_bytes bigint")
    roots = recipes.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(EMPTY).alias("print"), none.alias("parent"), none.alias("ref"),
        F.lit(0).cast("bigint").alias("n_bytes"),
    )
    return cut(placed.unionByName(roots))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, read in order and never held together."""
    node = digest = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"depth": node[0], "print": node[1], "ends_sha256": digest.hexdigest()}])

    for b in batches:
        for *here, ids in zip(*(b[c].to_pylist() for c in (*NODE, "ids"))):
            if here != node:
                if node:
                    yield done()
                node, digest = here, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield done()


def ends_digests(beginnings: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    ends = beginnings.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy(*NODE, F.shiftright("conv_id", _PIECE_BITS).alias("piece")).agg(ids.alias("ids"))
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return pieces.mapInArrow(_digest, "depth bigint, print binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, recipes: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``recipes`` (``conv_id``, ``base_id``, ``head``) has one row for each conversation: it begins
    with the first ``head`` turns of ``base_id`` and goes on with its own after its first
    ``head``. A base that does not exist gives no turns. Without recipes, conversations
    stay as they are.

    Turns are ordered by ``turn``, null first, and equal ones by the digest of their content. Repeated
    rows are turns of their own, a null role or text is empty, and a null ``conv_id`` is a
    conversation with the smallest id. No conversations give no rows.
    """
    turns = turn_references(conversations)
    if recipes is None:
        recipes = turns.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")).distinct()
    recipes = recipes.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv_id"), F.col("base_id").cast("bigint"),
        F.coalesce(F.col("head").cast("bigint"), F.lit(0)).alias("head"),
    )
    beginnings = rebuilt_beginnings(turns, cut(recipes))
    nodes = cut(
        beginnings.groupBy(*NODE, "parent", "ref")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    )
    if not nodes.groupBy(*NODE).count().where("count > 1").isEmpty():
        raise ArithmeticError("two different beginnings share a fingerprint")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), NODE, "left").fillna(0, "n_children")
    nodes = cut(nodes)

    # What a node adds to the nodes above it is counted on the way of its smallest member, which passes them all.
    own = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")
    )
    totals = ["n_leaves", "saved_tokens"]
    ways = beginnings.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").fillna(0, totals)
    below = running_fold(ways, "conv_id", [F.col("depth").desc()], totals, lambda a, b: (a[0] + b[0], a[1] + b[1]))
    below = below.groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in totals))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", "parent"], "left")
        .join(below, NODE).join(ends_digests(beginnings), NODE, "left")
        .select(
            F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "depth", F.nullif("parent_conv_id", F.lit(NO_ID)).alias("parent_conv_id"),
            "n_convs", "n_children", *totals, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def prefix_trie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tree of shared beginnings when every five conversations continue heads of their first one.

    How long the head is depends on the conversation's id, so that the tree branches at every depth.
    """
    conversations = spark.read.parquet(f"{base_dir}/conversations.parquet")
    conv = F.col("conv_id")
    recipes = conversations.select(
        "conv_id", (conv - conv % 5).alias("base_id"), (F.crc32(conv.cast("string")) % 9).alias("head")
    ).distinct()
    return prefix_trie(conversations, recipes)
