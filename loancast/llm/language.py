"""Language identification in two steps: the family first, then the language within it.

Related languages share most of their letter sequences, so one classifier over
all languages spends its capacity on telling families apart. Here a linear model
picks the family, and linear support vector machines, one for each pair of the
family's languages, vote on the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loancast.llm.scratch import saved, with_small_batches

UNKNOWN = "und"
# Languages by family (ISO 639-1). A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "pt", "it", "ca", "gl", "ro"],
    "slavic": ["ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "mr", "ne", "bn", "gu", "pa", "ur"],
    "uralic": ["fi", "et", "hu"],
    "semitic": ["ar", "he", "mt"],
}

# Letter sequences of three bytes are hashed to this many features.
DIMENSIONS = 2048
# Texts are read in pieces of this many characters and scored this many at a
# time, so neither long texts nor large batches need much memory.
PIECE_CHARS = 1 << 20
ROWS = 1024


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def letter_profile(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of the whole text's hashed byte trigram counts."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(text or ""), PIECE_CHARS):
        b = np.frombuffer(f" {text[at : at + PIECE_CHARS].lower()} ".encode(), np.uint8).astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(32 - DIMENSIONS.bit_length() + 1), minlength=DIMENSIONS)
    root = np.sqrt(counts)
    return (root / max(np.linalg.norm(root), 1.0)).astype(np.float32)


@dataclass
class LanguageModel:
    """Linear weights of the family step and of each pair of languages in a family."""

    families: dict[str, list[str]]
    family_weights: np.ndarray | None = None
    family_bias: np.ndarray | None = None
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each profile."""
        names = list(self.families)
        if self.family_weights is None:
            chosen, sure = np.zeros(len(profiles), int), np.ones(len(profiles))
        else:
            z = profiles @ self.family_weights.T + self.family_bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            chosen, sure = p.argmax(1), p.max(1)
        language = np.empty(len(profiles), object)
        for k, name in enumerate(names):
            rows, members = np.flatnonzero(chosen == k), self.families[name]
            votes, support = np.zeros((2, len(rows), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                weights, bias = self.pairs[a, b]
                first = 1 / (1 + np.exp(-(profiles[rows] @ weights + bias)))
                votes[:, i] += first > 0.5
                votes[:, j] += first <= 0.5
                support[:, i] += first
                support[:, j] += 1 - first
            best = (votes + support / len(members)).argmax(1)
            language[rows] = np.array(members, object)[best]
            if len(members) > 1:
                sure[rows] *= support[np.arange(len(rows)), best] / (len(members) - 1)
        return language, sure


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` texts of each language in ``labelled`` (doc_id, text, lang).

    The texts are picked by a hash of their id, so a rerun fits the same model.
    Rows without a language or without a letter in their text are left out;
    None when no row is left.
    """
    usable = with_small_batches(labelled).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return None
    families: dict[str, list[str]] = {}
    for language in sorted(sizes):
        families.setdefault(family_of(language), []).append(language)
    model = LanguageModel(families)
    if len(sizes) == 1:
        return model

    @F.pandas_udf("array<float>")
    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(text) for text in texts])

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows_per_language / n)])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    family = F.create_map(*[F.lit(x) for k, name in enumerate(families) for m in families[name] for x in (m, float(k))])
    sample = usable.where(draw < share[F.col("lang")]).select("lang", family[F.col("lang")].alias("family"), profiles("text").alias("profile"))
    # The sample is small: few partitions keep the many short passes of a fit short.
    sample = saved(sample.repartition(2), "language-sample").withColumn("features", array_to_vector("profile"))
    found = {row["lang"] for row in sample.select("lang").distinct().toLocalIterator()}
    for name in list(families):
        families[name] = [m for m in families[name] if m in found]
    if len(families) > 1:
        fit = LogisticRegression(labelCol="family", family="multinomial", regParam=1e-3, maxIter=30, standardization=False).fit(sample)
        model.family_weights, model.family_bias = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    for members in families.values():
        for a, b in combinations(members, 2):
            pair = sample.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))
            fit = LinearSVC(regParam=1e-3, maxIter=30, standardization=False).fit(pair)
            model.pairs[a, b] = fit.coefficients.toArray(), fit.intercept
    return model


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the whole text alone.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when there is no model. Columns of those names are replaced.
    """
    docs = with_small_batches(docs).drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(np.stack([letter_profile(t) for t in texts.iloc[at : at + ROWS]])) for at in range(0, len(texts), ROWS)]
            yield pd.DataFrame({"lang_pred": np.concatenate([p[0] for p in parts]), "score": np.concatenate([p[1] for p in parts])} if parts else {"lang_pred": [], "score": []})

    letters = has_letter(F.col("text"))
    return docs.select(F.struct("*").alias("doc"), letters.alias("letters"), guess("text").alias("guess")).select(
        "doc.*",
        F.when(F.col("letters"), F.col("guess.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )
