"""Quality classifier: a factorisation machine over words, structure and length.

Each text becomes a sparse row: its hashed words, and the levels of a few
measures of its structure and size. The machine gives each feature a weight
and a short vector. A pair of features adds the product of their vectors, so
it can tell that a sign of junk matters only together with another one. By the
identity (sum of v)^2 - sum of v^2 = 2 * (sum over all pairs), all pairs are
scored in time linear in the number of features.
"""

from __future__ import annotations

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

WORD_BUCKETS = 1 << 14
RANK = 8
# A document of at least this score is kept; low, as losing a good one costs more than keeping a poor one.
KEEP_SCORE = 0.3

_LEVELS = 12
# Bytes counted as a share of the text, and the characters that make up each share.
_SHARES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r", "line": b"\n", "stop": b".,", "loud": b"!?",
    "sign": b"|#$%&*@^~<>=+_{}[]\\/", "quote": b"\"'()-:;",
}
_CLASS = np.full(256, len(_SHARES), np.int64)
for _k, _members in enumerate(_SHARES.values()):
    _CLASS[list(_members)] = _k
N_MEASURES = len(_SHARES) + 5
N_FEATURES = WORD_BUCKETS + N_MEASURES * _LEVELS


@dataclass
class Rows:
    """Sparse rows: ``feature`` and ``value`` of all rows one after another, and where each row begins."""

    feature: np.ndarray
    value: np.ndarray
    begin: np.ndarray  # one more than there are rows

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begin) - 1), np.diff(self.begin))


def _level(share: np.ndarray) -> np.ndarray:
    """0 for none, then one level for each doubling from 1/1024 up to one half and more."""
    return np.where(share > 0, np.clip(np.floor(np.log2(np.maximum(share, 1e-9))) + 11, 1, _LEVELS - 1), 0).astype(np.int64)


def features(data: np.ndarray, at: np.ndarray) -> Rows:
    """Features of a run of texts, given as bytes and offsets."""
    n, words = len(at) - 1, Words(data, at)
    size = np.maximum(np.diff(at), 1)
    text = np.repeat(np.arange(n), np.diff(at))
    kinds = np.bincount(text * (len(_SHARES) + 1) + _CLASS[data], minlength=n * (len(_SHARES) + 1)).reshape(n, -1)
    count = np.bincount(words.text, minlength=n)
    hashed = words.hashes()
    keys = np.unique(words.text * (1 << 32) + (hashed >> np.uint64(32)).astype(np.int64))
    distinct = np.bincount(keys >> 32, minlength=n)
    lengths = np.bincount(words.text, words.end - words.start, minlength=n)
    measures = [_level(kinds[:, k] / size) for k in range(len(_SHARES))]
    measures += [
        _level(1 - distinct / np.maximum(count, 1)),
        np.clip(lengths / np.maximum(count, 1), 0, _LEVELS - 1).astype(np.int64),
        np.clip(np.log2(size) - 4, 0, _LEVELS - 1).astype(np.int64),
        np.clip(np.log2(count + 1), 0, _LEVELS - 1).astype(np.int64),
        _level(kinds[:, 3] / np.maximum(count, 1)),
    ]
    fixed = WORD_BUCKETS + np.stack(measures, 1) + np.arange(N_MEASURES) * _LEVELS
    words_of = np.unique((keys >> 32) * WORD_BUCKETS + (keys & (WORD_BUCKETS - 1)))
    row = np.concatenate([np.repeat(np.arange(n), N_MEASURES), words_of // WORD_BUCKETS])
    order = np.argsort(row, kind="stable")
    many = np.bincount(words_of // WORD_BUCKETS, minlength=n)
    value = np.concatenate([np.full(n * N_MEASURES, N_MEASURES**-0.5), (np.maximum(many, 1) ** -0.5)[words_of // WORD_BUCKETS]])
    feature = np.concatenate([fixed.ravel(), words_of % WORD_BUCKETS])
    return Rows(feature[order], value[order], np.append(0, np.cumsum(many + N_MEASURES)))


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    vectors: np.ndarray  # feature, rank

    def scores(self, rows: Rows) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._raw(rows)[0], -30, 30)))

    def _raw(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        each = self.vectors[rows.feature] * rows.value[:, None]
        total = np.add.reduceat(each, rows.begin[:-1], axis=0)
        pairs = (total**2 - np.add.reduceat(each**2, rows.begin[:-1], axis=0)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weight[rows.feature] * rows.value, rows.begin[:-1]) + pairs, total, each

    def score(self, text: Column) -> Column:
        """Column with the probability that ``text`` is of good quality."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            parts = [self.scores(features(data, at)) for _, data, at in slices(texts)]
            return pa.array(np.concatenate([np.zeros(0), *parts]))

        return quality(text)


_ROW = T.StructType().add("feature", T.ArrayType(T.IntegerType())).add("value", T.ArrayType(T.FloatType()))


@F.arrow_udf(_ROW)
def _training_features(texts: pa.Array) -> pa.Array:
    begin, feature, value = [np.zeros(1, np.int64)], [], []
    for _, data, at in slices(texts):
        rows = features(data, at)
        begin.append(rows.begin[1:] + begin[-1][-1])
        feature.append(rows.feature)
        value.append(rows.value)
    offsets = pa.array(np.concatenate(begin).astype(np.int32))
    lists = [
        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0), *x]).astype(kind)))
        for x, kind in ((feature, np.int32), (value, np.float32))
    ]
    return pa.StructArray.from_arrays(lists, names=["feature", "value"])


def fit_quality(rows: DataFrame, steps: int = 500, batch: int = 128, rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
    """Fits the machine to (text, label) rows, which must be few enough for the driver.

    With one class only, or without rows, every text scores nearly alike.
    """
    table = rows.select(_training_features("text").alias("f"), "label").select("f.feature", "f.value", "label").toArrow()
    y = (np.array(table["label"].to_pylist(), float) > 0).astype(float)
    own = [table[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("feature", "value")]
    random = np.random.default_rng(7)
    bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    model = FactorisationMachine(bias, np.zeros(N_FEATURES), random.normal(0, 0.05, (N_FEATURES, RANK)))
    if not 0 < y.sum() < len(y):
        model.vectors[:] = 0
        return model
    spread = [np.zeros(N_FEATURES), np.zeros((N_FEATURES, RANK))]
    order = np.arange(len(y))
    for _ in range(-(-steps * batch // len(order))):  # small samples are gone through more often
        random.shuffle(order)
        for part in (order[k : k + batch] for k in range(0, len(order), batch)):
            lists = [own[0][k] for k in part]
            x = Rows(
                np.concatenate(lists), np.concatenate([own[1][k] for k in part]).astype(float), np.append(0, np.cumsum([len(f) for f in lists]))
            )
            raw, total, each = model._raw(x)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[part]) / len(part))[x.row()]
            touched, at = np.unique(x.feature, return_inverse=True)
            slope = [np.bincount(at, error * x.value), np.zeros((len(touched), RANK))]
            pull = (error * x.value)[:, None] * (total[x.row()] - each)
            for r in range(RANK):
                slope[1][:, r] = np.bincount(at, pull[:, r])
            for values, sums, g in zip((model.weight, model.vectors), spread, slope):  # AdaGrad
                g += decay * values[touched]
                sums[touched] += g**2
                values[touched] -= rate * 5 * g / (np.sqrt(sums[touched]) + 1e-6)
    return model


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, by a model fitted on the labelled ones that are not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.3). Null
    and empty texts are scored too; repeated rows stay. Other columns of
    ``documents`` are not read.
    """
    model = fit_quality(training_rows(documents, labels, "quality"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the whole documents table for quality."""
    documents = read_documents(spark, tables_dir)
    return score_quality(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
