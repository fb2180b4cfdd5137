"""Classes of texts, learned from the rows that have a label.

The texts are dealt into two halves by a hash. Each half is classified by a
model that was fitted to the other one, so neither a row's own label nor that
of a copy of its text has any influence on its class. That also makes the
labelled rows a fair test of the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.base import Estimator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are hashed to so many features, which bounds the model however many words there are.
FEATURES = 1 << 16


def words_col(text: Column) -> Column:
    """Runs of letters in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1), F.array().cast("array<string>"))


def class_chances(
    rows: DataFrame, text: str, features: Column, label: Column, classes: int, estimator: Estimator, max_rows: int | None = None
) -> DataFrame:
    """``rows`` with ``chances``, the probability of each class 0 .. ``classes`` - 1.

    ``features`` is an array of strings, each of which counts once. Rows whose
    ``label`` is null or no class teach nothing. A model is fitted to about
    ``max_rows`` of the others at most, chosen by a hash (default: all). One
    row without features per class is added, so no class is ever impossible
    and a table without labels gives equal chances.
    """
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_x")
    half = F.pmod(F.xxhash64(text), F.lit(2))
    marked = rows.select("*", half.alias("_half"), features.alias("_words"), label.cast("double").alias("_label"))
    known = marked.where(F.col("_label").between(0, classes - 1))
    if max_rows is not None:
        share = min(1.0, 2 * max_rows / max(known.count(), 1))
        order = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000))
        known = known.where(order < int(share * 1_000_000))
    every = rows.sparkSession.createDataFrame([(float(k), []) for k in range(classes)], "_label double, _words array<string>")
    estimator = estimator.copy({estimator.featuresCol: "_x", estimator.labelCol: "_label", estimator.probabilityCol: "_chances"})
    parts = []
    for k in (0, 1):
        model = estimator.fit(hashed.transform(known.where(F.col("_half") != k).select("_label", "_words").union(every)))
        parts.append(model.transform(hashed.transform(marked.where(F.col("_half") == k))))
    return reduce(DataFrame.union, parts).select(*rows.columns, vector_to_array("_chances").alias("chances"))
