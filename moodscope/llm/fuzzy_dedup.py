"""Near-duplicate documents by SimHash, joined on Golay-code keys.

Fingerprints of near copies differ in a few bits, so they cannot be joined as
they are. The 64 bits are cut into three segments, and each is decoded with
the binary Golay code, in which every 23-bit word lies within 3 bits of just
one of 4096 codewords. A segment's keys are the codewords that it or a word one
bit away decodes to: one key or six. Two properties follow:

* segments that differ by at most one bit: the codeword of one is among the
  keys of the other;
* segments that differ by two bits: both decode one bit away to the word
  between them, so their keys overlap.

With at most 4 differing bits in three segments, either two segments differ by
at most one bit each, or they differ by 0, 2 and 2 bits. Joining on a pair of
segments, one by codeword and one by keys, finds all pairs of the first kind.
Joining on one equal segment and the keys of another finds the second kind. An
exact count of differing bits follows, so no pair is lost and none is wrong.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.llm.batches import read_documents
from moodscope.operators.components import connected_components
from moodscope.llm.simhash import simhash_column
from moodscope.session import checkpoint_dir

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and size
_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _error_table() -> np.ndarray:
    """The error of at most 3 bits that leaves each remainder; the code is perfect, so there is just one."""
    table = np.zeros(2048, np.int64)
    single = [_remainder(1 << k) for k in range(23)]
    for i in range(23):
        table[single[i]] = 1 << i
        for j in range(i):
            table[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                table[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    return table


_ERROR = _error_table()
_LOW = np.array([_remainder(w) for w in range(4096)])
_HIGH = np.array([_remainder(w << 12) for w in range(2048)])


def golay_index(words: np.ndarray) -> np.ndarray:
    """Number (0 to 4095) of the codeword nearest to each 23-bit word."""
    return (words ^ _ERROR[_LOW[words & 4095] ^ _HIGH[words >> 12]]) >> 11


def golay_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Per word, the codewords of the word and of all words one of its ``size`` bits away; -1 marks repeats."""
    near = np.concatenate([[0], 1 << np.arange(size)])
    keys = np.sort(golay_index(words[:, None] ^ near), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def _join_keys(prints: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys under which each fingerprint is looked up and is found, as one array of keys per kind of pair."""
    bits = prints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    part = [((bits >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64) for first, size in SEGMENTS]
    index = [golay_index(p) for p in part]
    near = [golay_keys(p, size) for p, (_, size) in zip(part, SEGMENTS)]

    def packed(kind: int, one: np.ndarray, other: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.where(keys < 0, -1, kind << 40 | one << 12 | other)

    seek, found = [], []
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        seek.append(packed(kind, near[i], index[j][:, None], near[i]))
        found.append(packed(kind, index[i][:, None], near[j], near[j]))
    for kind, (i, j) in enumerate(((0, 1), (1, 2), (2, 0)), 3):
        both = packed(kind, part[i][:, None], near[j], near[j])
        seek.append(both)
        found.append(both)
    return seek, found


def _lists(keys: list[np.ndarray]) -> pa.Array:
    keys = np.concatenate(keys, axis=1)
    used = keys >= 0
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used.sum(1))).astype(np.int32)), pa.array(keys[used]))


@F.arrow_udf(T.StructType().add("seek", T.ArrayType(T.LongType())).add("found", T.ArrayType(T.LongType())))
def _keys(prints: pa.Array) -> pa.Array:
    seek, found = _join_keys(prints)
    return pa.StructArray.from_arrays([_lists(seek), _lists(found)], names=["seek", "found"])


def close_prints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) ids of all pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``classes`` holds (id, print), each print once. A pair is kept under one
    kind of key only, the first that its differing bits allow.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits, not {max_bits}")
    keyed = classes.select("id", "print", _keys("print").alias("k"))
    a = keyed.select(F.col("id").alias("a"), F.col("print").alias("pa"), F.explode("k.seek").alias("key"))
    b = keyed.select(F.col("id").alias("b"), F.col("print").alias("pb"), F.explode("k.found").alias("key"))
    differ = F.col("pa").bitwiseXOR(F.col("pb"))
    one, two, three = (
        F.bit_count(differ.bitwiseAND(F.lit(int(np.uint64(((1 << size) - 1) << first).view(np.int64))))) for first, size in SEGMENTS
    )
    kind = (
        F.when((one <= 1) & (two <= 1), 0)
        .when((one <= 1) & (three <= 1), 1)
        .when((two <= 1) & (three <= 1), 2)
        .when(one == 0, 3)
        .when(two == 0, 4)
        .otherwise(5)
    )
    near = (F.col("pa") < F.col("pb")) & (F.bit_count(differ) <= max_bits) & (F.shiftright("key", 40) == kind)
    return a.join(b, "key").where(near).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and a component is everything linked directly or through others. It
    is named by its smallest doc_id. Fingerprints are 16 hex digits. Null and
    empty texts have fingerprint zero and are linked like any other. Equal
    fingerprints are taken together before the search, so a large group of
    copies costs no more than one document. Repeated rows stay.
    """
    checkpoint_dir(documents.sparkSession)
    prints = documents.select("doc_id", simhash_column(F.col("text"), shingle).alias("print")).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    roots = connected_components(close_prints(classes, max_bits))
    named = classes.join(roots, "id", "left").select("print", F.coalesce("component", "id").alias("component_id")).checkpoint()
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(named, "print").select("doc_id", digits, "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the whole documents table into near-duplicate components."""
    return near_duplicates(read_documents(spark, tables_dir))
