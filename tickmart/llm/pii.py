"""Personal data in text: exact patterns, and a span classifier trained without labels.

Four patterns (email, ip, card, phone) with their checks give the base spans, which
always stand. Looser patterns propose more candidates, such as phone numbers
without a country code or addresses written out with "at" and "dot". Three labelers
vote on every candidate: the pattern's checks, a gazetteer of known prefixes and
endings, and the words before it. Expectation-maximisation estimates from their
agreement how reliable each labeler is; the resulting soft labels train a naive
Bayes classifier over the candidate's features, which decides on the loose ones.

Only vote patterns and feature values from fixed lists are collected, a few hundred
rows whatever the corpus holds.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.llm.text import KEY, texts
from tickmart.session import cut

KINDS = ["email", "ip", "card", "phone"]
# A look-behind starts each match where its run of characters starts, and possessive
# repeats never go back, so a very long run is read once and not once per character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{1,63}+(?: ?(?:\(dot\)|\[dot\]| dot ) ?[a-z0-9-]{1,63}+){1,4}+",
    "phone": r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
}
# Endings of mail domains, first digits of card issuers, country calling codes and area code brackets
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^0*(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\()",
}
# Words that come before each kind of personal data in English, German, French and Spanish
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono)\b",
}
OTHER_CONTEXT = r"(?i)\b(?:version|isbn|issn|order|page|section|no|nr|invoice|serial|doi)\b"
VOTES = ["checks", "gazetteer", "context"]
BEFORE = 40
ACCEPT = 0.9


def _candidates(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Each match with the length of the text since the last one and the end of that text."""
    return F.filter(
        F.zip_with(
            F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda gap, value: F.struct(
                F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.length(gap).alias("gap"),
                F.right(gap, F.lit(BEFORE)).alias("before"), value.alias("value"),
            ),
        ),
        lambda x: x["value"].isNotNull(),
    )


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _passes(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.when(n.between(13, 19), _luhn(digits)).otherwise(False))
        .otherwise(n.between(9, 15))
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """All candidate spans of every text with their position in code points and the labelers' votes.

    ``base`` marks the matches of the exact patterns that pass their checks.
    """
    text = F.col("text")
    digit = text.rlike("[0-9]")
    none = F.array().cast("array<struct<kind:string,strict:boolean,gap:int,before:string,value:string>>")
    found = [F.when(text.contains("@") if k == "email" else digit, _candidates(text, k, p, True)).otherwise(none) for k, p in PATTERNS.items()]
    found += [F.when(text.rlike(r"(?i)\bdot\b") if k == "email" else digit, _candidates(text, k, p, False)).otherwise(none) for k, p in LOOSE.items()]
    rows = texts(docs).select(*KEY, F.posexplode_outer(F.flatten(F.array(*found))).alias("pos", "c"))
    rows = rows.where("c IS NOT NULL").select(*KEY, "pos", "c.*").dropDuplicates([*KEY, "pos"])
    so_far = Window.partitionBy(*KEY, "kind", "strict").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    kind, value, before = F.col("kind"), F.col("value"), F.col("before")

    def of_kind(patterns: dict[str, str], column: Column) -> Column:
        return F.coalesce(*(F.when(kind == k, column.rlike(p)) for k, p in patterns.items()))

    rows = rows.select(*KEY, "kind", "strict", "value", "before", (end - F.length("value")).alias("start"), end.alias("end"))
    rows = rows.withColumn("passes", _passes(kind, value))
    return rows.select(
        *KEY, "kind", "start", "end",
        (F.col("strict") & F.col("passes")).alias("base"),
        F.when(~F.col("passes"), -1).when(F.col("strict"), 1).otherwise(0).alias("checks"),
        F.when(of_kind(GAZETTEER, value), 1).otherwise(-1).alias("gazetteer"),
        F.when(of_kind(CONTEXT, before), 1).when(before.rlike(OTHER_CONTEXT), -1).otherwise(0).alias("context"),
        F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)).alias("digits"),
    )


def estimate_reliabilities(patterns: dict[tuple, int], rounds: int = 50) -> tuple[list[float], dict[tuple, float]]:
    """Each labeler's reliability, and the probability that candidates with each vote pattern are personal data.

    ``patterns`` counts the candidates by ``(kind, vote, vote, ...)``; votes are 1, -1 or 0 for none.
    """
    voters = range(len(next(iter(patterns), ("",))) - 1)
    reliability = [0.8 for _ in voters]
    prior = {p[0]: 0.5 for p in patterns}
    truth: dict[tuple, float] = {}
    for _ in range(rounds):
        for p in patterns:
            odds = math.log(prior[p[0]] / (1 - prior[p[0]]))
            odds += sum(p[j + 1] * math.log(reliability[j] / (1 - reliability[j])) for j in voters)
            truth[p] = 1 / (1 + math.exp(-odds))
        for kind in prior:
            own = [p for p in patterns if p[0] == kind]
            share = sum(truth[p] * patterns[p] for p in own) / sum(patterns[p] for p in own)
            prior[kind] = min(0.95, max(0.05, share))
        for j in voters:
            cast = [p for p in patterns if p[j + 1]]
            right = sum(patterns[p] * (truth[p] if p[j + 1] > 0 else 1 - truth[p]) for p in cast)
            reliability[j] = min(0.95, max(0.55, (right + 8) / (sum(patterns[p] for p in cast) + 10)))
    return reliability, truth


def _lookup(values: dict[str, float], key: Column) -> Column:
    if not values:
        return F.lit(0.0)
    table = F.create_map(*(F.lit(x) for x in chain.from_iterable(values.items())))
    return F.coalesce(F.try_element_at(table, key), F.lit(0.0))


def classify(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``p``, the trained classifier's probability that each is personal data."""
    votes = candidates.groupBy("kind", *VOTES).count().collect()
    _, truth = estimate_reliabilities({(r["kind"], *(r[v] for v in VOTES)): r["count"] for r in votes})
    key = F.concat_ws(":", "kind", *VOTES)
    soft = _lookup({":".join(map(str, p)): t for p, t in truth.items()}, key)
    features = ["kind", *(F.concat_ws(":", F.lit(f), "kind", f) for f in [*VOTES, "digits"])]
    names = F.array(*features)
    sums = (
        candidates.select(soft.alias("yes"), F.explode(names).alias("feature"))
        .groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")).collect()
    )
    total = {r["feature"]: (r["yes"], r["no"]) for r in sums if r["feature"] in KINDS}
    weights = {}
    for r in sums:
        if r["feature"] in KINDS:
            weights[r["feature"]] = math.log((r["yes"] + 1) / (r["no"] + 1))
        else:
            yes, no = total[r["feature"].split(":")[1]]
            weights[r["feature"]] = math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2))
    odds = F.aggregate(names, F.lit(0.0), lambda s, f: s + _lookup(weights, f))
    return candidates.withColumn("p", 1 / (1 + F.exp(-odds)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its ``spans`` (kind number, start, end, base) by kind and start.

    A null text has none; null and repeated ids are rows like any other. A span the
    classifier adds never overlaps a base span or an earlier added one.
    """
    scored = classify(cut(find_candidates(docs))).where(F.col("base") | (F.col("p") >= ACCEPT))
    by_start = Window.partitionBy(*KEY).orderBy("start", "end", "kind")
    taken = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_base = F.min(F.when(F.col("base"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(taken, F.lit(0)) <= F.col("start")) & (F.coalesce(next_base, F.col("end")) >= F.col("end"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = (
        scored.withColumn("free", free).where(F.col("base") | F.col("free"))
        .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct(rank.alias("kind"), "start", "end", "base"))).alias("spans"))
    )
    empty = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,base:boolean>>")
    return texts(docs).select("doc_id", *KEY).join(spans, KEY, "left").withColumn("spans", F.coalesce("spans", empty))


def pii_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data of each kind each document of a corpus holds, and where."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["base"])

    def written(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"] - 1], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")

    counts = [number(i).alias(f"n_{k}") for i, k in enumerate(KINDS, 1)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
