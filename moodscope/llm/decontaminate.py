"""Finds passages of benchmark items in documents.

Every item gets a SimHash fingerprint of its five-word shingles. A document is
read through windows with as many words as the item, one at each word. The
fingerprints of windows and items are matched by a multi-index of eight
one-byte blocks: if two fingerprints differ in at most 23 bits, one block
differs in at most two, and each item is filed under all values that close to
its own. So no pair within that radius is missed. For each match, the similarity
of the two bags of shingles decides: the shared occurrences divided by all.

A window can only be that similar if enough of its shingles occur in some
item at all. Counting those first spares the fingerprints of all other windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.llm.batches import read_documents
from moodscope.llm.words import Words, mix, slices
from moodscope.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
BLOCK_ERRORS = 2
RADIUS = 8 * (BLOCK_ERRORS + 1) - 1
# Benchmark text that is searched for at once. A larger benchmark is searched
# for in several passes, so the index that each task holds stays small.
PASS_BYTES = 8_000_000
# Items of fewer words turn up in clean text by chance. Only a document of just these words counts as a leak of one.
LEAST_PASSAGE = 3

_STEP = np.uint64(0x100000001B3)
_FILTER = 1 << 22
# Windows that are fingerprinted at once, so a long text needs little memory.
_WINDOWS = 1 << 14
_LEAKS = T.ArrayType(
    T.StructType().add("item", T.IntegerType()).add("similarity", T.DoubleType()).add("first_word", T.LongType())
)


def _shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of each run of ``size`` word hashes."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + count]
    return mix(total)


def _fingerprints(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """SimHash of the ``count`` shingles from each position in ``first``."""
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.zeros((len(bits) + 1, 64), np.int64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[first + count] - sums[first]) > count, axis=1, bitorder="little").view("<u8")[:, 0]


class _SameSize:
    """The items with one number of words, found by fingerprint."""

    def __init__(self, numbers: list[int], bags: list[np.ndarray]):
        self.numbers, self.shingles = numbers, len(bags[0])
        self.bags = [np.unique(b, return_counts=True) for b in bags]
        self.prints = np.concatenate([_fingerprints(b, np.zeros(1, np.int64), len(b)) for b in bags])
        values = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        own = self.prints.view(np.uint8).reshape(-1, 8)
        self.filed = np.stack([values[:, own[:, b]] <= BLOCK_ERRORS for b in range(8)])  # block, value, item

    def matches(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs of fingerprints within the radius."""
        blocks = prints.view(np.uint8).reshape(-1, 8)
        filed = reduce(np.logical_or, (self.filed[b][blocks[:, b]] for b in range(8)))
        window, item = np.nonzero(filed)
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[near], item[near]

    def similarity(self, item: int, bag: np.ndarray) -> float:
        values, counts = self.bags[item]
        mine, times = np.unique(bag, return_counts=True)
        at = np.minimum(np.searchsorted(values, mine), len(values) - 1)
        shared = np.minimum(times, counts[at])[values[at] == mine].sum()
        return float(shared / (len(bag) + counts.sum() - shared))


class BenchmarkIndex:
    """Search structure for the texts of some benchmark items."""

    def __init__(self, texts: list[str | None]):
        by_size: dict[int, list[int]] = {}
        bags, self.short = [], {}
        for number, text in enumerate(texts):
            data = np.frombuffer((text or "").encode(), np.uint8)
            hashes = Words(data, np.array([0, len(data)])).hashes()
            bags.append(_shingles(hashes, min(SHINGLE, max(len(hashes), 1))))
            if len(hashes) >= SHINGLE:
                by_size.setdefault(len(hashes), []).append(number)
            elif len(hashes):
                self.short.setdefault((len(hashes), int(bags[-1][0])), []).append(number)
        self.sizes = [_SameSize(numbers, [bags[k] for k in numbers]) for _, numbers in sorted(by_size.items())]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(bags[k] for same in by_size.values() for k in same)]))
        self.filter = np.zeros(_FILTER, bool)
        self.filter[(self.known % _FILTER).astype(np.int64)] = True

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it contains: number, similarity, and the first word of the best window."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, at in slices(texts):
            words = Words(data, at)
            hashes = words.hashes()
            shingles = _shingles(hashes)
            maybe = np.flatnonzero(self.filter[(shingles % _FILTER).astype(np.int64)])
            maybe = maybe[words.text[maybe] == words.text[maybe + SHINGLE - 1]]
            maybe = maybe[np.isin(shingles[maybe], self.known)]
            begin = np.searchsorted(words.text, np.arange(len(at)))
            for text in np.unique(words.text[maybe]).tolist():
                own = slice(begin[text], begin[text + 1] - SHINGLE + 1)
                shared = np.zeros(own.stop - own.start, bool)
                shared[maybe[(maybe >= own.start) & (maybe < own.stop)] - own.start] = True
                found[first + text] = self._passages(shingles[own], shared)
            for size in {size for size, _ in self.short}:
                for text, item, start in self._short_passages(hashes, words.text, begin, size):
                    found[first + text].append({"item": item, "similarity": 1.0, "first_word": start})
        return found

    def _short_passages(self, hashes: np.ndarray, text_of: np.ndarray, begin: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of the first place where a text has all ``size`` words of an item."""
        runs = _shingles(hashes, size)
        wanted = np.array([value for words, value in self.short if words == size], np.uint64)
        at = np.flatnonzero(np.isin(runs, wanted))
        at = at[text_of[at] == text_of[at + size - 1]]
        if size < LEAST_PASSAGE:
            at = at[np.diff(begin)[text_of[at]] == size]
        _, once = np.unique(np.stack([text_of[at].astype(np.uint64), runs[at]]), axis=1, return_index=True)
        for place in np.sort(at[once]).tolist():
            for item in self.short[size, int(runs[place])]:
                yield int(text_of[place]), item, place - int(begin[text_of[place]])

    def _passages(self, shingles: np.ndarray, shared: np.ndarray) -> list[dict]:
        known = np.append(0, np.cumsum(shared))
        best: dict[int, tuple[float, int]] = {}
        for same in self.sizes:
            count = min(same.shingles, len(shingles))
            # A similarity of s needs s / (1 + s) of the shingles of both sides to be shared.
            least = np.ceil(SIMILARITY / (1 + SIMILARITY) * (count + same.shingles) - 1e-9)
            first = np.flatnonzero(known[count:] - known[:-count] >= least)
            if not len(first):
                continue
            for part in np.split(first, np.flatnonzero(np.diff(first // _WINDOWS)) + 1):
                low, high = part[0], part[-1] + count
                for window, item in zip(*same.matches(_fingerprints(shingles[low:high], part - low, count))):
                    start = int(part[window])
                    score = same.similarity(int(item), shingles[start : start + count])
                    if score >= SIMILARITY and score > best.get(same.numbers[item], (0.0, 0))[0]:
                        best[same.numbers[item]] = score, start
        return [{"item": k, "similarity": s, "first_word": at} for k, (s, at) in sorted(best.items())]

    def leaks(self, text: Column) -> Column:
        """Column with the items that ``text`` contains, in whatever case; an empty array for clean, empty and null texts."""

        @F.arrow_udf(_LEAKS)
        def leaks(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item", pa.int32()), ("similarity", pa.float64()), ("first_word", pa.int64())]))
            return pa.array(self.search(texts), kind)

        return leaks(F.lower(text))


def benchmark_passes(benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> Iterator[tuple[list, BenchmarkIndex]]:
    """(item ids, index) of parts of the benchmark with about ``pass_bytes`` of text each, in lower case."""
    items = benchmark.select("item_id", F.lower("text").alias("text")).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if rows:
            yield [r.item_id for r in rows], BenchmarkIndex([r.text for r in rows])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) of each item that a document contains.

    ``first_word`` is the number of the word where the most similar window
    begins. An item of three or four words is found where they all stand in a row, a shorter
    one only in documents of just its words. Items without words match nothing. A repeated row or item gives
    repeated results.
    """
    spark, kind = documents.sparkSession, benchmark.schema["item_id"].dataType
    parts = []
    for ids, index in benchmark_passes(benchmark):
        names = spark.createDataFrame(list(enumerate(ids)), T.StructType().add("item", T.IntegerType()).add("item_id", kind))
        leak = documents.select("doc_id", F.inline(index.leaks(F.col("text"))))
        part = leak.join(F.broadcast(names), "item").select("doc_id", "item_id", "similarity", "first_word")
        if parts:  # a benchmark of several passes: write each out, so that one index at a time is held
            checkpoint_dir(spark)
            part = part.checkpoint()
        parts.append(part)
    if parts:
        return reduce(DataFrame.union, parts)
    none = [F.lit(None).cast(kind).alias("item_id"), F.lit(0.0).alias("similarity"), F.lit(0).cast("bigint").alias("first_word")]
    return documents.select("doc_id", *none).where(F.lit(False))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for _, index in benchmark_passes(benchmark):
        documents = documents.where(F.size(index.leaks(F.col("text"))) == 0)
    return documents


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return find_leaks(
        read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
