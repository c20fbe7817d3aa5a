"""Language identification: the family first, then the language within it, by linear support vector machines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.llm.ordering import bound_text_batches, release_memory, unused_name
from districtlens.session import materialize

# Families of common language codes. A code that is missing here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indic": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
}
FEATURES = 1 << 12
LETTER = re.compile(r"[^\W\d_]")


def byte_trigrams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in lower-cased ``text``: a vector of length one."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype="uint8").astype("uint32")
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(grams, minlength=FEATURES) / len(grams))


@dataclass
class Duels:
    """One linear machine for each pair of classes; the class with most won duels is predicted."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None
    offsets: np.ndarray | None = None

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """The winner, ties by total margin, and its confidence in its closest duel (0 to 1)."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ features + self.offsets
        won, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        closest = np.full(len(self.classes), np.inf)
        for (first, second), margin in zip(self.pairs, margins):
            for name, own in ((first, margin), (second, -margin)):
                won[name] += own > 0
                total[name] += own
                closest[name] = min(closest[name], own)
        best = int(np.lexsort((-total, -won))[0])
        return self.classes[best], float(1 / (1 + np.exp(-2 * np.clip(closest[best], -30, 30))))


@dataclass
class LanguageModel:
    """Duels between families, and for each family those between its languages."""

    families: Duels | None
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a whole text; ``und`` and 0 where it is null or has no letter."""
        if not self.families or not text or not LETTER.search(text):
            return "und", 0.0
        features = byte_trigrams(text)
        family, sure = self.families.predict(features)
        language, surer = self.languages[family].predict(features)
        return language, min(sure, surer)


def training_rows(features: pa.ChunkedArray) -> np.ndarray:
    """One row for each of ``features``, the bytes of a vector, and a last column of ones for the offset.

    The vectors are copied once, straight to their place: a group of some thousand takes tens of megabytes a copy.
    """
    rows = np.ones((len(features), FEATURES + 1), "float32")
    for row, value in zip(rows, features):
        row[:-1] = np.frombuffer(value.as_buffer(), "float32")
    return rows


def linear_machine(rows: np.ndarray, first: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine that is positive for the ``rows`` in ``first``.

    Minimises the mean squared hinge loss plus the penalty on the weights'
    squares by accelerated gradient steps. Rows have length one before their last column of ones, which bounds the safe step.
    """
    signs = np.where(first, 1, -1).astype(rows.dtype)
    share = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(rows.dtype)  # both sides weigh the same
    shrink = np.full(rows.shape[1], penalty, rows.dtype)
    shrink[-1] = 0
    now = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        after = ahead - ((-2 * share * signs * short) @ rows + shrink * ahead) / 4.1
        ahead, now = after + step / (step + 3) * (after - now), after
    return now[:-1].astype("float64"), float(now[-1])


def training_sample(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Up to ``rows_per_language`` rows of ``doc_id, text, lang`` for each language, the same in every run."""
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id", "text"), 11) / float(1 << 53)
    few = labelled.join(F.broadcast(counts), "lang") \
        .where(draw * F.col("rows") < 1.2 * rows_per_language + 50).withColumn("draw", draw)
    first = Window.partitionBy("lang").orderBy("draw", "doc_id")
    return few.withColumn("place", F.row_number().over(first)) \
        .where(F.col("place") <= rows_per_language).select("text", "lang")


def fit_language_model(labelled: DataFrame, rows_per_language: int = 1000,
                       families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without a language or a letter are left out.

    The machines are trained on a sample of at most ``rows_per_language``
    whole texts of each language, which is plenty for their 4,096 features. One
    job trains all of them, each in a task of its own.
    """
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}

    @F.pandas_udf("binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        for texts in batches:
            yield texts.map(lambda text: byte_trigrams(text).astype("float32").tobytes())

    bound_text_batches(labelled.sparkSession)
    lettered = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = materialize(training_sample(lettered, rows_per_language).select("lang", features("text").alias("features")),
                         "language-sample")
    members: dict[str, list[str]] = {}
    for code, in sorted(sample.select("lang").distinct().collect()):
        members.setdefault(family_of.get(code, f"={code}"), []).append(code)
    if not members:
        return LanguageModel(None, {})

    def duels(classes: list[str]) -> Duels:
        return Duels(classes, list(combinations(range(len(classes)), 2)))

    between, within = duels(sorted(members)), {name: duels(codes) for name, codes in members.items()}
    contests = [(group, first, second) for group in (between, *within.values()) for first, second in group.pairs]
    sides = [(number, code, name == group.classes[first])
             for number, (group, first, second) in enumerate(contests) for name in (group.classes[first], group.classes[second])
             for code in (members[name] if group is between else [name])]

    def fit(rows: pa.Table) -> pa.Table:
        release_memory()
        weights, offset = linear_machine(training_rows(rows["features"]), rows["first"].to_numpy())
        return pa.table({"contest": rows["contest"][:1], "weights": pa.array([weights.tobytes()], pa.binary()), "offset": [offset]})

    if contests:
        table = sample.sparkSession.createDataFrame(sides, "contest int, lang string, first boolean")
        fitted = {row.contest: row for row in sample.join(F.broadcast(table), "lang").groupBy("contest").applyInArrow(
            fit, "contest int, weights binary, offset double").collect()}
        for group in (between, *within.values()):
            own = [fitted[number] for number, contest in enumerate(contests) if contest[0] is group]
            if own:
                group.weights = np.stack([np.frombuffer(row.weights) for row in own])
                group.offsets = np.array([row.offset for row in own])
    return LanguageModel(between, within)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``documents`` plus the predicted ``language`` and its ``score`` from 0 to 1, from the whole text alone.

    They replace columns of the same names.
    """

    @F.pandas_udf(f"`{language}` string, `{score}` double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(value) for value in texts], columns=[language, score])
        release_memory()

    bound_text_batches(documents.sparkSession)
    found = unused_name(documents, "found")
    others = [name for name in documents.columns if name.lower() not in (language.lower(), score.lower())]
    # A filter on the result would otherwise be pushed below and predict every text a second time, in a second worker.
    return documents.withColumn(found, predict.asNondeterministic()(text)).select(
        *[F.col(f"`{name}`") for name in others], f"{found}.{language}", f"{found}.{score}")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(documents.where(~held_out()).select("doc_id", "text", "lang"))
    return identify_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
