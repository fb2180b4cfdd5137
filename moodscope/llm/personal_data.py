"""Finds personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict formats come first: what passes them is always reported. Beside them,
generous generators propose further spans, which may overlap: addresses with a
spelled-out "at", numbers without a country code or with other separators.
Boosted trees score each proposal by its format and context. They learn from
the corpus itself: its strict spans, rewritten in the looser forms that people
use, are the examples, and dates, order numbers, amounts and the like in the
same places are the counterexamples. So are the looser forms themselves after a word
such as "order", which is how the trees learn to mind the context. Loose proposals of
the corpus teach nothing unless they are surely something else, since they may be
personal data. A threshold for each kind, set on examples kept aside, accepts a proposal
only at the demanded precision.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.llm.batches import read_documents
from moodscope.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")
# Examples of a kind beyond this number share its weight, so that a common format leaves room for rare ones.
FULL_WEIGHT = 5_000
PRECISION = 0.99
# Larger lengths and counts are described alike, so there are only so many different descriptions.
LARGEST = 40
# So many rewritten forms, and as many lookalikes, are made from each strict span.
FORMS = 4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,64}(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{1,64}){0,8}")
_SPELLED_DOT = re.compile(r" ?[(\[]dot[)\]] ?")
_SPELLED_AT = re.compile(r" ?(?:@|[(\[]at[)\]]) ?")
_NUMBER = re.compile(r"(?<!\w)[+(]?[0-9][0-9 ()./-]{5,40}[0-9]")
_DIGITS = re.compile(r"[0-9]{7,19}")
_HINTS = (
    ("mail", "contact", "write", "correo", "courriel"),
    ("ip", "host", "server", "address"),
    ("card", "visa", "credit", "pay", "tarjeta", "carte", "karte"),
    ("phone", "tel", "call", "fax", "mobile", "telefon", "téléphone", "teléfono"),
)
# Words before things that only look like personal data.
_NUMBERED = ("order", "invoice", "item", "serial", "isbn", "pedido", "factura", "commande", "facture", "bestellung", "rechnung")
_OTHER_HINTS = (("package", "branch", "meet"), ("version", "release", "section", "chapter"), _NUMBERED, _NUMBERED)
# So many spans of a text are scored at a time.
_SLICE = 10_000

Span = tuple[int, int, int]  # start, number of the kind, end


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def _small_parts(address: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in address.split(".")))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in time linear in the text: one look to either side of each at sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - len(text[free:at]) + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """All spans in a strict format, by start and kind; per kind they never overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _small_parts(m[0])]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data, strict ones included, without repeats."""
    found = set(strict_spans(text))
    if "@" in text or "(at)" in text or "[at]" in text:
        found |= {(m.start(), 0, m.end()) for m in _AT.finditer(text)}
    if _DIGIT.search(text):
        for pattern in (_NUMBER, _DIGITS):
            for m in pattern.finditer(text):
                count = len(_digits(m[0]))
                kinds = [1] * (m[0].count(".") >= 3) + [2] * (12 <= count <= 19) + [3] * (7 <= count <= 15)
                found |= {(m.start(), kind, m.end()) for kind in kinds}
    return sorted(found)


def _host(address: str) -> str:
    """What follows the at sign of an address, with spelled-out dots as dots."""
    return _SPELLED_DOT.sub(".", _SPELLED_AT.split(address, maxsplit=1)[-1])


def _hint(before: str, kind: int) -> int:
    """1 if the last telling word speaks for the kind, -1 if it speaks against it, 0 without any."""
    lower = before.lower()
    # Compared by their ends, since "bestellung" holds "tel".
    wanted, other = (max(lower.rfind(w) + len(w) if w in lower else 0 for w in words) for words in (_HINTS[kind], _OTHER_HINTS[kind]))
    return (wanted > other) - (wanted < other)


def _covered(text: str, spans: list[Span]) -> bytearray:
    """A one for every character of ``text`` within a span."""
    marks = bytearray(len(text))
    for start, _, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def features(text: str, span: Span) -> list[float]:
    """Numbers that describe the format of a span and the text around it."""
    start, kind, end = span
    part, before, after = text[start:end], text[max(start - 24, 0) : start], text[end : end + 1]
    digits = _digits(part)
    groups = re.findall(r"[0-9]+", part)
    numbers = [
        kind == 0, kind == 1, kind == 2, kind == 3,
        len(part), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        part.count("."), part.count("-") + part.count("/"), part.count(" "), part.count("("), part[:1] == "+", "@" in part,
        bool(digits) and _luhn(digits), len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        before[-1:].isalnum(), after.isalnum(), before[-1:] in ("=", '"', ":"), kind == 0 and "." in _host(part),
        _hint(before, kind),
    ]
    return [min(x, LARGEST) for x in numbers]


def loosened(kind: int, part: str) -> list[str]:
    """Looser ways to write a strict span, none of which passes the strict format."""
    if kind == 0:
        name, _, host = part.partition("@")
        dots = host.replace(".", " [dot] ")
        return [f"{name} (at) {host}", f"{name}(at){host}", f"{name} [at] {dots}", f"{name} @ {host}"]
    groups = re.findall(r"[0-9]+", part)
    if kind == 1:
        return [". ".join(groups), " .".join(groups), " . ".join(groups)]
    digits = "".join(groups)
    if kind == 2:
        fours = re.findall(r"[0-9]{1,4}", digits)
        return [mark.join(fours) for mark in (".", "/", "  ", " - ")]
    if len(groups) < 3:
        groups = [digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]]
    country, area, *rest = [g for g in groups if g] if groups[0] else ["", *groups[1:]]
    national = [mark.join([area, *rest]) for mark in "-. "] + [f"({area}) {'-'.join(rest)}"]
    return national + [mark.join([country, area, *rest]) for mark in "-. " if country]


def lookalikes(kind: int, part: str) -> list[str]:
    """Other things of similar form that are no personal data, made from the digits or words of a strict span."""
    if kind == 0:
        name, _, host = part.partition("@")
        word = host.partition(".")[0]
        return [f"{name} (at) {word}", f"{name} [at] {word}", f"{name} @{word}"]
    digits = _digits(part)
    seed = int(digits[-9:])
    if kind == 1:
        large = [str(256 + seed // 7**k % 700) for k in range(4)]
        return [". ".join(large), ".".join(large), ". ".join(str(1 + seed % 6 + k) for k in range(4))]
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + seed % 9) % 10)
        fours = re.findall(r"[0-9]{1,4}", wrong)
        return [wrong, *(mark.join(fours) for mark in (".", "/", "  ", " - ", " ", "-"))]
    year, month, day = f"{1950 + seed % 90}", f"{1 + seed // 90 % 12:02d}", f"{1 + seed // 1080 % 28:02d}"
    dates = [mark.join(date) for mark in "-./ " for date in ((year, month, day), (day, month, year))]
    amounts = [mark.join([str(1 + seed % 999), digits[-6:-3], digits[-3:]]) for mark in ". "]
    return [
        *dates, *amounts, *(mark.join([str(1 + seed % 99), digits[-9:-6], digits[-6:-3], digits[-3:]]) for mark in ". "),
        f"{year}-{month}-{day} {seed % 24:02d}", f"{year}-{int(year) + 3}", f"{year}/{digits[-5:]}",
        f"978-{digits[-1]}-{digits[-3:-1]}-{digits[-9:-3]}-{digits[-4]}", *(digits[-k:] for k in range(7, 1 + len(digits))),
    ]


def _surely_other(kind: int, part: str) -> bool:
    """True for a proposal that cannot be of its kind, whatever the separators."""
    if kind == 0:
        return "." not in _host(part)
    groups = re.findall(r"[0-9]+", part)
    if kind == 1:
        return len(groups) != 4 or not _small_parts(".".join(groups))
    return not _luhn("".join(groups)) if kind == 2 else len(groups) == 1


def examples(text: str) -> list[tuple[list[float], bool]]:
    """(features, whether it is personal data) of proposals to learn from."""
    strict = strict_spans(text)
    rows = []
    for start, kind, end in strict:
        part = text[start:end]
        before, after = text[max(start - 24, 0) : start], text[end : end + 1]
        for wanted, forms in ((True, loosened(kind, part)), (False, lookalikes(kind, part))):
            first = zlib.crc32(f"{start} {part}".encode())
            for form in (forms[(first + k) % len(forms)] for k in range(min(FORMS, len(forms)))):
                rows.append((features(before + form + after, (len(before), kind, len(before) + len(form))), wanted))
                if wanted:
                    other = _OTHER_HINTS[kind][first % len(_OTHER_HINTS[kind])] + " "
                    rows.append((features(other + form + after, (len(other), kind, len(other) + len(form))), False))
    covered = _covered(text, strict)
    free = (s for s in proposals(text) if covered.find(1, s[0], s[2]) < 0)
    return rows + [(features(text, s), False) for s in free if _surely_other(s[1], text[s[0] : s[2]])]


_EXAMPLE = T.StructType().add("features", T.ArrayType(T.DoubleType())).add("wanted", T.BooleanType())


@F.arrow_udf(T.ArrayType(_EXAMPLE))
def _examples(texts: pa.Array) -> pa.Array:
    rows = [[{"features": [float(x) for x in f], "wanted": w} for f, w in examples(t.as_py() or "")] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("features", pa.list_(pa.float64())), ("wanted", pa.bool_())])))


@dataclass
class PersonalDataModel:
    """Trees that score proposals, and the score from which each kind is accepted."""

    trees: BoostedTrees
    thresholds: list[float]

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Accepted proposals apart from the strict spans, the best first; none overlaps another span."""
        covered = _covered(text, strict)
        free = [s for s in proposals(text) if covered.find(1, s[0], s[2]) < 0]
        good: list[tuple[float, Span]] = []
        for k in range(0, len(free), _SLICE):
            part = free[k : k + _SLICE]
            scores = self.trees.scores(np.array([features(text, s) for s in part], float)).tolist()
            good += [(-score, span) for score, span in zip(scores, part) if score >= self.thresholds[span[1]]]
        chosen: list[Span] = []
        for _, span in sorted(good):
            if covered.find(1, span[0], span[2]) < 0:
                covered[span[0] : span[2]] = b"\1" * (span[2] - span[0])
                chosen.append(span)
        return chosen

    def spans(self, text: Column) -> Column:
        """Column with the strict and the added spans of ``text`` as arrays of (start, kind, end), each by start."""
        span = T.ArrayType(T.StructType().add("start", T.LongType()).add("kind", T.IntegerType()).add("end", T.LongType()))

        @F.arrow_udf(T.StructType().add("strict", span).add("added", span))
        def spans(texts: pa.Array) -> pa.Array:
            strict, added = [], []
            for value in (t.as_py() or "" for t in texts):
                strict.append(strict_spans(value))
                added.append(sorted(self.added(value, strict[-1])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
            arrays = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in x], kind) for x in (strict, added)]
            return pa.StructArray.from_arrays(arrays, names=["strict", "added"])

        return spans(text)

    def redact(self, text: Column) -> Column:
        """``text`` with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""

        @F.arrow_udf("string")
        def redact(texts: pa.Array) -> pa.Array:
            return pa.array([None if t is None else self._redacted(t) for t in texts.to_pylist()], pa.string())

        return redact(text)

    def _redacted(self, text: str) -> str:
        strict = strict_spans(text)
        parts, done = [], 0
        for start, kind, end in sorted(strict + self.added(text, strict)):
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def _described(documents: DataFrame) -> DataFrame:
    """(features, wanted, aside, n): how many examples in all documents have the same description.

    Copies of a text count once. ``aside`` marks the examples of a third of the texts.
    """
    examples = documents.select(F.xxhash64("text").alias("copy"), F.posexplode(_examples("text"))).select("copy", "pos", "col.*")
    different = examples.dropDuplicates(["copy", "pos"])
    return different.groupBy("features", "wanted", (F.pmod("copy", F.lit(3)) == 0).alias("aside")).agg(F.count("*").alias("n"))


def _weights(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers ``n``, made smaller where a kind has over ``FULL_WEIGHT`` examples of personal data, or of other things."""
    group = 2 * x[:, : len(KINDS)].argmax(axis=1) + y
    return n * np.minimum(1, FULL_WEIGHT / np.maximum(np.bincount(group, n, 2 * len(KINDS)), 1))[group]


def fit_personal_data(documents: DataFrame, precision: float = PRECISION) -> PersonalDataModel:
    """Fits trees and thresholds to the examples of all documents.

    Spark counts the examples by their description; only these counts are fitted in one place.
    The examples of two thirds of the texts train the trees, the others set the thresholds:
    the lowest score above which the demanded share of examples is personal data,
    but one half at least. A kind that never gets there accepts no proposals.
    """
    rows = _described(documents).toArrow()
    x = np.array(rows["features"].to_pylist(), float).reshape(len(rows), len(features("", (0, 0, 0))))
    y, aside = (np.array(rows[c].to_pylist(), bool) for c in ("wanted", "aside"))
    order = np.lexsort((y, aside, *x.T))  # the same trees, in whatever order the counts arrive
    x, y, aside, n = x[order], y[order], aside[order], rows["n"].to_numpy()[order].astype(float)
    weight = _weights(x, y, n)
    trees = fit_trees(x[~aside], y[~aside], weight[~aside])
    scores, thresholds = trees.scores(x[aside]), []
    for kind in range(len(KINDS)):
        own = x[aside][:, kind] == 1
        best, place = np.unique(-scores[own], return_inverse=True)
        every, right = (np.cumsum(np.bincount(place, w, len(best))) for w in (weight[aside][own], (weight * y)[aside][own]))
        # One wrong proposal is assumed beside those seen, so a few examples prove nothing.
        good = np.flatnonzero(right / (every + 1) >= precision)
        thresholds.append(max(float(-best[good[-1]]), 0.5) if len(good) else np.inf)
    return PersonalDataModel(trees, thresholds)


def _count(spans: Column, kind: int) -> Column:
    """Number of the spans that are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns doc_id, the number of strict spans of each kind, base_sha256 (a
    digest of the list of strict spans) and spans (all spans, as
    ``kind:start:end`` in code points, end exclusive). Null and empty texts
    have none. Repeated rows stay; other columns are not read.
    """
    found = documents.select("doc_id", fit_personal_data(documents).spans(F.col("text")).alias("s"))
    counts = [_count(F.col("s.strict"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    every = F.array_sort(F.concat("s.strict", "s.added"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("s.strict")), 256).alias("base_sha256"), _listed(every).alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return find_personal_data(read_documents(spark, tables_dir))
