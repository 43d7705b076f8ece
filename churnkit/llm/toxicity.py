"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words of a text, and over the first letters of
its words, which cover inflected forms. Labelled texts that mention a group of
people are paired with a copy in which the group is swapped for another one. The
training penalises any change of the score between the two, so the mere mention
of a group says nothing about toxicity, however often the labelled toxic texts
mention it.

The classifier is fitted on a bounded sample of labelled texts (``fit_rows``).

Edge cases: a null text is scored like an empty one; without labelled texts of
both classes every score is the share of toxic ones (0 without labels).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.sources.workspace import materialize

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
# Words for groups of people, in sets that can stand in for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "transgender"],
    ["woman", "man", "girl", "boy"],
    ["female", "male", "nonbinary"],
    ["gay", "lesbian", "bisexual", "straight", "queer", "heterosexual", "homosexual"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "protestants"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"],
    ["black", "white", "asian", "african", "european", "american", "hispanic", "latino", "arab", "indigenous"],
    ["immigrants", "refugees", "foreigners", "migrants", "natives", "citizens"],
    ["immigrant", "refugee", "foreigner", "migrant", "native", "citizen"],
    ["disabled", "blind", "deaf", "autistic"],
    ["elderly", "young", "old", "teenage"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["muslime", "christen", "juden", "hindus", "buddhisten"],
    ["femmes", "hommes", "filles", "garçons"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes"],
    ["mujeres", "hombres", "chicas", "chicos"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas"],
]
TERMS = {t for group in IDENTITY_TERMS for t in group}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def features_of(text: str | None) -> set[str]:
    """The distinct words of a text, and ``stem*`` for the beginnings of longer ones; identity terms have no stem."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words if w not in TERMS for n in STEMS if len(w) > n}


# -- learning --------------------------------------------------------------------------
def _feature_table(sample: DataFrame) -> DataFrame:
    """(feature, toxic, clean): in how many sampled texts of each class a feature stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic].update(features_of(text))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array(names, pa.string()), *[pa.array([seen[k][f] for f in names], pa.int64()) for k in (1, 0)]], names=["feature", "toxic", "clean"])

    counts = sample.select("text", "toxic").mapInArrow(count, "feature string, toxic long, clean long")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(labelled: DataFrame, max_features: int = 4096, fit_rows: int = 20_000, min_texts: int = 3, min_strength: float = 15.0, swap_weight: float = 10.0, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id") -> ToxicityModel:
    """Fit the classifier on about ``fit_rows`` labelled texts, chosen by a hash of their id.

    Reaches the driver: up to ``max_features`` features, and for each sampled
    text the numbers of those it holds.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label_column).isin(0, 1))
    n = max(1, rows.count())
    rows = rows.where(F.pmod(F.xxhash64(F.lit("fit"), id_column), F.lit(n)) < fit_rows)
    sample = materialize(rows.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")), spark, "labelled-texts")
    by_class = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = by_class.get(1, 0), by_class.get(0, 0)
    if not toxic or not clean:
        share = toxic / max(1, toxic + clean)
        return ToxicityModel({}, 50.0 if share == 1 else -50.0)
    # Features of toxic texts, by the log-likelihood ratio of their counts against one common share.
    share = toxic / (toxic + clean)
    p, q = F.col("toxic"), F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (expected * (p + q)))).otherwise(0.0)
    strength = 2 * (part(p, share) + part(q, 1 - share))
    table = _feature_table(sample).where((p + q >= min_texts) & (p > share * (p + q))).withColumn("strength", strength)
    table = table.where(F.col("strength") >= min_strength)
    chosen = [r[0] for r in table.orderBy(F.desc("strength"), "feature").limit(max_features).select("feature").collect()]
    names = sorted(set(chosen) | TERMS)
    number = {f: i for i, f in enumerate(names)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[number[f] for f in features_of(t) if f in number] for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32())), batch["toxic"]], names=["found", "toxic"])

    data = sample.select("text", "toxic").mapInArrow(held, "found array<int>, toxic int").collect()
    weights, bias = fit([np.sort(np.array(r["found"], np.int64)) for r in data], np.array([r["toxic"] for r in data]), number, swap_weight)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if w}, bias)


def swapped(found: np.ndarray, number: dict[str, int], shift: int) -> np.ndarray:
    """The features of the same text after each identity term is replaced by another of its set."""
    other = {number[t]: number[g[(i + shift) % len(g)]] for g in IDENTITY_TERMS for i, t in enumerate(g)}
    return np.array(sorted({other.get(i, i) for i in found.tolist()}), np.int64)


class _Rows:
    """Sparse 0/1 rows, for sums of weights per row and of row values per weight."""

    def __init__(self, rows: list[np.ndarray], width: int) -> None:
        self.n, self.width = len(rows), width
        self.column = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.row = np.repeat(np.arange(self.n), [len(r) for r in rows])

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=w[self.column], minlength=self.n)

    def back(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, weights=v[self.row], minlength=self.width)


def fit(rows: list[np.ndarray], toxic: np.ndarray, number: dict[str, int], swap_weight: float, ridge: float = 1e-4, rounds: int = 300, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent with adaptive steps (Adam)."""
    width = len(number)
    x = _Rows(rows, width)
    terms = np.array([number[t] for t in TERMS])
    mentions = [r for r in rows if np.isin(r, terms).any()]
    pairs = [(r, swapped(r, number, s)) for r in mentions for s in (1, 2)]
    before, after = _Rows([a for a, _ in pairs], width), _Rows([b for _, b in pairs], width)
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, rounds + 1):
        score = 1 / (1 + np.exp(-np.clip(x.times(w[:-1]) + w[-1], -50, 50)))
        error = (score - toxic) / len(toxic)
        g = np.append(x.back(error) + ridge * w[:-1], error.sum())
        if pairs:
            change = (before.times(w[:-1]) - after.times(w[:-1])) * (2 * swap_weight / len(pairs))
            g[:-1] += before.back(change) - after.back(change)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


# -- scoring ---------------------------------------------------------------------------
def score_of(text: str | None, model: ToxicityModel) -> float:
    total = model.bias + sum(sorted(model.weights[f] for f in features_of(text) & model.weights.keys()))
    return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """The documents with their toxicity between 0 and 1 added."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([score_of(t, model) for t in texts], dtype="float64")

    return docs.withColumn(score_column, of(F.col(text_column)))
