"""Language identification by rank-order n-gram profiles.

A profile is a language's most frequent character n-grams in order. A document
gets the language whose profile its own most frequent n-grams fit best, by the
sum of out-of-place distances: how far each n-gram's rank is from its rank in the
profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.llm.text import KEY, few_rows, keep_rows, texts
from tickmart.session import new_work_dir

UNKNOWN = "und"
PROFILE = 400
# documents a language's profile is learned from; more would not change its frequent n-grams
TRAINING_DOCS = 5000
_NONE = (1 << 21) - 1


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ranked_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams (1 to 3 characters) of the words of ``text`` and their counts, most frequent first.

    Anything but letters separates words; an n-gram is three code points in one
    integer. Equally frequent n-grams stand in the order of their code points.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)
    keep = letter | np.concatenate(([True], letter[:-1]))  # one separator between words
    c = np.concatenate(([32], codes[keep], [32]))
    ones = c[c != 32]
    grams = np.concatenate((
        (ones << 42) | (_NONE << 21) | _NONE,
        (c[:-1] << 42) | (c[1:] << 21) | _NONE,
        (c[:-2] << 42) | (c[1:-1] << 21) | c[2:],
    ))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    counts = np.diff(np.append(first, len(grams)))
    order = np.argsort(-counts, kind="stable")
    return grams[first][order], counts[order]


def learn_profiles(labelled: DataFrame, size: int = PROFILE, max_docs: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language in ``labelled`` (id_, text, lang).

    Reads the whole text of about ``max_docs`` documents of each language, picked by a hash
    of their ids, or of all if there are fewer.
    """
    per_lang = labelled.groupBy("lang").count().select("lang", F.least(F.lit(1.0), max_docs / F.col("count")).alias("share"))
    # read back, its size is known: texts are not moved to meet a few rows
    path = f"{new_work_dir(labelled.sparkSession, 'languages')}/shares"
    per_lang.write.parquet(path)
    picked = labelled.join(labelled.sparkSession.read.parquet(path), "lang").where(
        F.pmod(F.xxhash64("id_"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist(), strict=True):
                grams, counts = ranked_ngrams(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"]
                )

    grams = picked.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    totals = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for r in top:
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(g, np.int64) for lang, g in profiles.items()}


class Classifier:
    """Out-of-place distances to every profile at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.size, self.langs = size, sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), [np.int64(-1)]]))
        self.ranks = np.full((len(self.grams), max(1, len(self.langs))), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def __call__(self, text: str) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the greatest possible."""
        grams = ranked_ngrams(text)[0][: self.size]
        if not self.langs or not (grams >= 33 << 42).any():
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = (self.grams[at] == grams)[:, None] & (self.ranks[at] >= 0)
        away = np.where(known, np.abs(self.ranks[at] - np.arange(len(grams))[:, None]), self.size)
        total = away.sum(axis=0)
        best = int(total.argmin())
        return self.langs[best], float(1 - total[best] / (self.size * len(grams)))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, its key, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    A null text, or one without letters, is ``und`` with score 0.
    """
    classifier = Classifier(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_rows(batches):
            found = [classifier(t) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["id_"], b["text_key"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", *KEY, "lang_pred", "score"],
            )

    rows = texts(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, id_ bigint, text_key bigint, lang_pred string, score double")


def held_out(doc_id):
    """A third of the documents, by id, that profiles are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def profiles_of(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from the labelled documents of ``docs`` that are not held out."""
    lang = F.col("lang").cast("string").alias("lang")
    return learn_profiles(texts(docs, lang).where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows in which no language can be told: no text, or no letter in it.

    Without labels to learn from, every text with a letter is of one unnamed language.
    """
    profiles = profiles_of(docs) or {"": np.zeros(0, np.int64)}
    return keep_rows(docs, identify_languages(docs, profiles).where(F.col("lang_pred") != UNKNOWN))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document of a corpus, and whether it was held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs, profiles_of(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
