"""Words that repeat with a fixed period, such as a phrase pasted over and over.

A run is a stretch of words in which each word equals the one ``period`` words
earlier. It must hold its period at least four times and cannot be extended.

* Every word of a run occurs at least four times in it. So words that are rarer
  than that within a segment cannot belong to a run, and split the segment. In
  the smaller pieces further words become rare, until nothing splits any more.
  Ordinary text falls to pieces within a few rounds.
* What is left is compared with itself, shifted by each possible period. A run
  of four periods holds three whole blocks of that length, wherever blocks are
  laid, so only every ``period``-th place is compared at first, by a hash of the
  block that begins there. Matches are then followed word by word to both ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_REPEATS = 4
LEAST_WORDS = 6

RUN = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())
_ODD = np.uint64(0x9E3779B97F4A7C15)


def frequent_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches left when words too rare in their stretch split it, again and again.

    A round that drops fewer than one word in a thousand is the last: what it
    would still split changes only how much is scanned, not what is found.
    """
    place = np.arange(len(words))
    segment = np.zeros(len(words), np.int64)
    while len(place):
        _, member, count = np.unique(segment * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        frequent = count[member] >= LEAST_REPEATS
        left = int(frequent.sum())
        settled = (len(place) - left) * 1000 < len(place)
        place = place[frequent]
        segment = np.cumsum(np.diff(place, prepend=-2) != 1)
        sizes = np.bincount(segment, minlength=1)
        large = sizes[segment] >= LEAST_WORDS if len(place) else np.zeros(0, bool)
        place, segment = place[large], segment[large]
        if settled:
            break
    if not len(place):
        return []
    first = np.flatnonzero(np.diff(place, prepend=-2) != 1)
    return list(zip(place[first].tolist(), (place[np.append(first[1:], len(place)) - 1] + 1).tolist()))


def _same(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the word ``period`` later."""
    same, size = 0, 16
    while True:
        if step > 0:
            low, high = at + same, min(at + same + size, len(words) - period)
        else:
            low, high = max(0, at - same - size + 1), at - same + 1
        if low >= high:
            return same
        differ = (words[low:high] != words[low + period : high + period])[::step]
        if differ.any():
            return same + int(differ.argmax())
        same, size = same + high - low, 2 * size


def scan_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs in a row of word numbers."""
    n, found = len(words), {}
    powers = np.cumprod(np.append(np.uint64(1), np.full(n, _ODD)))
    total = np.append(np.uint64(0), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:n]))
    # For each word, where a run found so far that holds it ends, and its period.
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    for period in range(1, n // LEAST_REPEATS + 1):
        block = np.diff(total[::period])
        at = np.flatnonzero(block[:-1] * powers[period] == block[1:]) * period
        # A run also repeats with every multiple of its period; that is no further run.
        known = (run_end[at] >= at + 2 * period) & (period % run_period[at] == 0)
        done = -1
        for place in at[~known].tolist():
            if place < done:
                continue
            done = place + _same(words, place, period, 1)
            start = place - _same(words, place - 1, period, -1)
            end = done + period
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.setdefault((start, end), period)
                longer = start + np.flatnonzero(run_end[start:end] < end)
                run_end[longer], run_period[longer] = end, period
    return [(start, end - start, period) for (start, end), period in found.items()]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(w, len(number)) for w in words])
    runs = [
        (first + start, length, period)
        for first, end in frequent_segments(numbers)
        for start, length, period in scan_segment(numbers[first:end])
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without the repeats of each run: only its first period stays, unless another run repeats it."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[k] for k in np.flatnonzero(keep).tolist()])


@F.arrow_udf(T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", T.StringType()))
def _runs(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        found = find_runs(words)
        runs.append([dict(zip(RUN.names, run)) for run in found])
        collapsed.append(collapse(words, found).decode())
    number = pa.struct([(name, pa.int64()) for name in RUN.names])
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(number)), pa.array(collapsed)], names=["runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``documents``.

    Words are separated by ASCII white space and compared exactly. ``runs`` holds
    (start, length, period) of each run in words, by start, then period.
    ``collapsed`` is the text with one space between words and without the repeats
    of its runs. A null text has no runs and is empty; repeated rows stay.
    """
    return documents.select("doc_id", _runs("text").alias("_found")).select("doc_id", "_found.runs", "_found.collapsed")


def _most_repeated(runs: Column) -> Column:
    """The run with the most repeats of its period, the first one of equals; null if there is none."""
    return F.reduce(
        runs,
        F.lit(None).cast(RUN),
        lambda best, run: F.when(run["length"] * best["period"] <= best["length"] * run["period"], best).otherwise(run),
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document, the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = found.withColumn("_best", _most_repeated(F.col("runs")))
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.call_function("div", 1000 * F.col("_best.length"), F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
