"""Toxic documents, by a chain of linear classifiers.

Categories are predicted one after the other.  Each model is a logistic
regression on the words of a text and on the beginnings of its words, which
carry over to forms that no labelled text has, and on the probabilities of the
categories before it.  For training these are predicted out of fold, by models
that have not seen the text, so that later models learn how far to trust them.

Models are fitted on a bounded sample of the labelled texts, and use a bounded
number of features; the tasks that score the corpus get their weights.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import storage
from meteoframe.llm.records import WordHashes, column_of, map_records

#: Labelled texts to learn from, at most about so many, and features of each, chosen by hash.
#: The models are fitted where the job was started, within a few hundred MB.
TRAINING_TEXTS, TEXT_FEATURES = 8_000, 2_000
#: Features of a model: those most unevenly spread over the two classes.
MODEL_FEATURES = 4_096
FOLDS = 3
#: Lengths of the word beginnings that are features.
STEMS = (4, 5)
PENALTY = 1e-3
STEPS = 150
#: Probability from which on a text belongs to a category.
THRESHOLD = 0.3
TOKEN = re.compile(r"\w+")


def features(hashes: WordHashes, text: str | None) -> np.ndarray:
    """Hashes of the distinct words of ``text`` in lower case, and of the beginnings of the longer ones."""
    words = set(TOKEN.findall(text.lower())) if text else set()
    stems = {word[:size] + "*" for size in STEMS for word in words if len(word) > size}
    return hashes.of([*words, *stems])


class Model(NamedTuple):
    """``weights`` by feature; ``earlier`` has one for each category before this one."""

    bias: float
    weights: dict[int, float]
    earlier: tuple[float, ...]

    def probability(self, found: set[int], known: list[float]) -> float:
        total = self.bias + sum(map(float.__mul__, self.earlier, known)) + math.fsum(self.weights[name] for name in self.weights.keys() & found)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


class Sample:
    """Labelled texts as pairs of row and feature number, with the names of the features."""

    def __init__(self, found: list[np.ndarray]) -> None:
        self.n = len(found)
        self.row = np.repeat(np.arange(self.n, dtype=np.int32), [len(names) for names in found])
        self.names, column = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
        self.column = column.astype(np.int32)

    def fit(self, truth: np.ndarray, known: np.ndarray, used: np.ndarray) -> tuple[Model, np.ndarray]:
        """A model of ``truth`` learnt from the rows ``used``, and its probability for every row."""
        # Features by chi-squared: how far their texts depart from the share of positive ones.
        inside = used[self.row]
        n, positive = max(1, used.sum()), truth[used].mean() if used.any() else 0.0
        texts = np.bincount(self.column[inside], minlength=len(self.names))
        hits = np.bincount(self.column[inside], truth[self.row[inside]], len(self.names))
        spread = (hits - texts * positive) ** 2 / np.maximum(1e-9, texts * (1 - texts / (n + 1)))
        chosen = np.argsort(-np.where(texts >= 2, spread, -1), kind="stable")[:MODEL_FEATURES]
        number = np.full(len(self.names), -1)
        number[chosen] = np.arange(len(chosen))
        column = number[self.column]
        row, column = self.row[column >= 0], column[column >= 0]

        width = len(chosen)
        totals = lambda weights: np.bincount(row, weights[column], self.n) + known @ weights[width:-1] + weights[-1]
        slopes = lambda errors: np.concatenate([np.bincount(column, errors[row], width), known.T @ errors, [errors.sum()]])
        # Steps that cannot overshoot: each weight's share of a bound on the curvature.
        size = np.where(used, np.bincount(row, minlength=self.n) + known.sum(axis=1) + 1.0, 0.0)
        bound = slopes(size) / (4 * n) + 1e-12
        # An absolute penalty, the smaller the rarer a feature, leaves weight only where it is needed.
        often = np.minimum(texts[chosen] / n, 1)
        penalty = PENALTY * np.concatenate([np.sqrt(often * (1 - often)), np.full(known.shape[1], 0.1), [0.0]])
        weights = ahead = np.zeros(width + known.shape[1] + 1)
        pace = 1.0
        for _ in range(STEPS):
            errors = np.where(used, 1 / (1 + np.exp(-np.clip(totals(ahead), -500, 500))) - truth, 0.0)
            moved = ahead - slopes(errors) / n / bound
            moved = np.sign(moved) * np.maximum(0, np.abs(moved) - penalty / bound)
            faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
            ahead = moved + (pace - 1) / faster * (moved - weights)
            weights, pace = moved, faster
        model = Model(float(weights[-1]), {name: weight for name, weight in zip(self.names[chosen].tolist(), weights.tolist()) if weight}, tuple(weights[width:-1].tolist()))
        return model, 1 / (1 + np.exp(-np.clip(totals(weights), -500, 500)))


def fit_chain(found: list[np.ndarray], truths: np.ndarray) -> list[Model]:
    """A model for each column of ``truths`` (0 or 1), from the features of each text."""
    sample = Sample(found)
    fold = np.arange(sample.n) % FOLDS
    known = np.zeros((sample.n, 0))
    chain = []
    for category in range(truths.shape[1]):
        truth = truths[:, category].astype(float)
        chain.append(sample.fit(truth, known, np.ones(sample.n, bool))[0])
        if category + 1 < truths.shape[1]:
            unseen = np.zeros(sample.n)
            for part in range(FOLDS):
                unseen[fold == part] = sample.fit(truth, known, fold != part)[1][fold == part]
            known = np.column_stack([known, unseen])
    return chain


def learn(texts: DataFrame, labels: DataFrame, key: str, text: str, categories: list[str]) -> list[Model]:
    """Fit a chain on the texts that ``labels`` (``key`` and a 0/1 column per category) covers.

    Rows with a NULL label are left out.  Without labelled texts there is
    nothing to learn, and the chain is empty.
    """
    labels = labels.select(F.col(key).alias("key"), F.array(*[F.col(name).cast("int") for name in categories]).alias("truth"))
    labels = labels.where(F.col("key").isNotNull() & ~F.exists("truth", lambda value: value.isNull()))
    share = min(1.0, TRAINING_TEXTS / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    hashes = WordHashes()

    def record(key, text, truth) -> list[tuple]:
        return [(np.sort(features(hashes, text))[:TEXT_FEATURES].tobytes(), truth)]

    rows = map_records(labelled.select("key", "text", "truth"), record, "features binary, truth array<int>").toPandas()
    if rows.empty:
        return []
    # The order of rows from many tasks may vary; the folds should not.
    rows = rows.sort_values("features", kind="stable")
    truths = np.array(rows["truth"].tolist(), float).reshape(len(rows), len(categories))
    return fit_chain([np.frombuffer(names, np.uint64) for names in rows["features"]], truths)


def probabilities(spark: SparkSession, chain: list[Model], text: str) -> Column:
    """An array with the probability of every category for the column ``text``; NULL texts have no features."""
    shared = spark.sparkContext.broadcast([tuple(model) for model in chain])
    hashes, models = WordHashes(), []

    def judge(text: str | None) -> list[float]:
        if not models:
            models.extend(Model(*model) for model in shared.value)
        found, known = set(features(hashes, text).tolist()), []
        for model in models:
            known.append(model.probability(found, known))
        return known

    return column_of(judge, "array<double>", text)


def judged(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with ``p_quality``, ``p_toxic`` and ``toxic``, learnt from ``labels`` (by ``doc_id``).

    The labels judge whether a text is well written and whether it is toxic; the
    chain predicts the first for the second.  Without any label the
    probabilities are NULL and no text is toxic.  Columns of these names are
    replaced.
    """
    categories = ["quality", "toxic"]
    chain = learn(texts, labels, "doc_id", "text", categories)
    known = texts.withColumn("_known", probabilities(texts.sparkSession, chain, "text"))
    for i, name in enumerate(categories):
        known = known.withColumn(f"p_{name}", F.get("_known", F.lit(i)))
    return known.drop("_known").withColumn("toxic", F.coalesce(F.col("p_toxic") > THRESHOLD, F.lit(False)))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every document."""
    documents = storage.read(spark, source_dir, "documents").select("doc_id", "text")
    return judged(documents, storage.read(spark, source_dir, "labels")).drop("text")
