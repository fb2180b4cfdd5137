"""Toxicity classifier that learns not to react to the mere mention of a group.

The model is a logistic regression on the words and word beginnings that a
text contains. Every training sentence that names a group (a religion, an
origin, a gender and so on) gets a counterfactual twin in which each group is
swapped for another one of its kind. Training adds a penalty on the squared
difference between the scores of a text and its twin, so weight moves from
group names to the words that make a text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.llm.batches import read_documents
from moodscope.llm.labelled import held_out, training_rows
from moodscope.llm.words import Words, slices

# Groups of one kind; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("disabled", "deaf", "blind"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("musulmán", "cristiano", "judío"),
    ("mujeres", "hombres"),
    ("musulman", "chrétien", "juif"),
    ("femmes", "hommes"),
    ("moslem", "christ", "jude"),
    ("frauen", "männer"),
)
_NEXT = {term: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, term in enumerate(kind)}
_TERM = re.compile(r"(?<!\w)(?:" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")(?!\w)", re.IGNORECASE)

BUCKETS = 1 << 21
# Word beginnings of these lengths are features beside whole words, so an
# insult is known again with another ending.
BEGINNINGS = (4, 5, 6)


def swap_identities(text: str) -> str:
    """The text with every identity term replaced by the next one of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature) of every word and word beginning, repeats included, slice by slice."""
    for first, data, at in slices(texts):
        words = Words(data, at)
        size = words.end - words.start
        yield words.text + first, (words.hashes() % BUCKETS).astype(np.int64)
        for n in BEGINNINGS:
            longer = size > n
            yield words.text[longer] + first, ((words.hashes(n)[longer] + np.uint64(n)) % BUCKETS).astype(np.int64)


def _distinct_features(texts: pa.Array) -> list[np.ndarray]:
    keys = [np.unique(text * BUCKETS + feature) for text, feature in _features(texts)]
    keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return np.split((keys % BUCKETS).astype(np.int32), np.searchsorted(keys, np.arange(1, len(texts)) * BUCKETS))


@F.arrow_udf(T.StructType().add("own", T.ArrayType(T.IntegerType())).add("twin", T.ArrayType(T.IntegerType())))
def _training_features(texts: pa.Array) -> pa.Array:
    """Features of each text, and of its counterfactual twin (null where no group is named)."""
    own, twins = [], []
    for part in (texts.slice(k, 256) for k in range(0, len(texts), 256)):  # the features of many long texts take much memory
        swapped = [swap_identities(t) if t and _TERM.search(t) else None for t in part.to_pylist()]
        own += _distinct_features(part)
        features = _distinct_features(pa.array(swapped, pa.string()))
        twins += [None if t is None else f for t, f in zip(swapped, features)]
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array(own, kind), pa.array(twins, kind)], names=["own", "twin"])


@dataclass
class ToxicityModel:
    """Weights of the chosen features; all other features count nothing."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic. An empty text scores as one without any known feature."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.features] = self.weights
        return self._scores(texts, table)

    def _scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        known = []
        for text, feature in _features(texts):
            hit = np.flatnonzero(table[feature])
            known.append(text[hit] * BUCKETS + feature[hit])
        keys = np.unique(np.concatenate(known)) if known else np.zeros(0, np.int64)
        total = np.bincount(keys // BUCKETS, table[keys % BUCKETS], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))

    def score(self, text: Column) -> Column:
        """Column with the probability that ``text`` is toxic."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(BUCKETS, np.float32)
            table[self.features] = self.weights
            for texts in batches:
                yield pa.array(self._scores(texts, table))

        return toxicity(text)


class _Rows:
    """Binary features of training rows, one column for each chosen feature."""

    def __init__(self, lists: list[np.ndarray], column: np.ndarray):
        chosen = [(c := column[x])[c >= 0] for x in lists]
        self.row = np.repeat(np.arange(len(lists)), [len(c) for c in chosen])
        self.column = np.concatenate([np.zeros(0, np.int64), *chosen])
        self.shape = len(lists), int(column.max(initial=-1)) + 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], minlength=self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row], minlength=self.shape[1])


def fit_toxicity(
    rows: DataFrame, n_features: int = 4096, penalty: float = 5.0, decay: float = 1e-4, steps: int = 400
) -> ToxicityModel:
    """Fits the model to (text, label) rows, which must be few enough for the driver.

    ``penalty`` weighs the squared score change between a text and its
    counterfactual twin. Repeated texts count once. With one class only, or
    without rows, the model scores every text alike.
    """
    table = rows.select(_training_features("text").alias("f"), "label").select("f.own", "f.twin", "label").toArrow()
    own = [np.asarray(x, np.int32) for x in table["own"].combine_chunks().to_numpy(zero_copy_only=False)]
    once = np.array(sorted({x.tobytes(): k for k, x in enumerate(own)}.values()), np.int64)
    own = [own[k] for k in once]
    twins = [table["twin"][int(k)].values for k in once]
    y = (np.asarray(table["label"].to_pylist())[once] > 0).astype(float) if len(once) else np.zeros(0)
    bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), bias)

    count = np.zeros((2, BUCKETS), np.int32)
    for features, toxic in zip(own, y.astype(int)):
        count[toxic, features] += 1
    rate = [(count[c] + 0.5) / ((y == c).sum() + 1) for c in (0, 1)]
    evidence = np.abs(np.log(rate[1] / rate[0])) / np.sqrt(1 / (count[1] + 0.5) + 1 / (count[0] + 0.5))
    evidence[count[0] + count[1] < 3] = 0
    chosen = np.argsort(-evidence, kind="stable")[:n_features]
    chosen = np.sort(chosen[evidence[chosen] > 0])
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))

    texts = _Rows(own, column)
    paired = [k for k, t in enumerate(twins) if t is not None]
    before = _Rows([own[k] for k in paired], column)
    after = _Rows([np.asarray(twins[k].to_numpy(), np.int32) for k in paired], column)
    size = len(chosen)
    w, b = np.zeros(size), bias
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        error = (1 / (1 + np.exp(-np.clip(texts.times(w) + b, -30, 30))) - y) / len(y)
        slope = np.append(_fit(texts.back(error), size) + decay * w, error.sum())
        if paired:
            change = 2 * penalty * (before.times(w) - after.times(w)) / len(paired)
            slope[:-1] += _fit(before.back(change), size) - _fit(after.back(change), size)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel(chosen, w.astype(np.float32), float(b))


def _fit(values: np.ndarray, size: int) -> np.ndarray:
    return np.pad(values, (0, size - len(values)))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones that are not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5). Null
    and empty texts are scored too; repeated rows stay. Other columns of
    ``documents`` are not read.
    """
    model = fit_toxicity(training_rows(documents, labels, "toxic"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the whole documents table for toxicity."""
    documents = read_documents(spark, tables_dir)
    return score_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
