"""Byte-pair encoding of long texts by tree concatenation, and decoding.

A long text is cut in halves, and these again, without regard to words. All
pieces are encoded side by side. Going up the tree, two neighbours are joined
by encoding a window around the cut anew. Where the window and a neighbour end
a word at the same place, they agree from there on, because a tokenizer reads
a text from left to right and merges inside words only. The window replaces
what lies between the two places of agreement. Without agreement on both
sides, the window doubles, up to both neighbours whole. So the result always
equals the encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import read_documents
from moodscope.llm.tokenizing import WordEncoder, read_tokenizer, tokenizer_path, word_encoder

LEAF_CHARS = 4096
WINDOW_CHARS = 64
# Words next to a cut that may be read otherwise without the text beyond it,
# such as the parts of a contraction or of a special token.
UNSURE_WORDS = 4
_SLICE_CHARS = 250_000
_WORD_END = "</w>"


class TreeEncoder:
    """Encodes texts for a vocabulary that marks word ends."""

    def __init__(self, encoder: WordEncoder, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS):
        tokens = encoder.tokenizer.get_vocab(with_added_tokens=True)
        added = {t.content for t in encoder.tokenizer.get_added_tokens_decoder().values()}
        if not any(t.endswith(_WORD_END) for t in tokens):
            raise ValueError("this tokenizer does not mark word ends")
        self._encoder, self._leaf, self._window = encoder, leaf, window
        self._ends, self._bytes = np.zeros(max(tokens.values()) + 1, bool), np.zeros(max(tokens.values()) + 1, np.int64)
        for token, k in tokens.items():
            self._ends[k] = token.endswith(_WORD_END) or token in added
            self._bytes[k] = len(token) - len(_WORD_END) * token.endswith(_WORD_END)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        depth = [max(0, (-(-len(t) // self._leaf) - 1).bit_length()) for t in texts]
        cuts = [[len(t) * k >> d for k in range((1 << d) + 1)] for t, d in zip(texts, depth)]
        leaves = iter(self._encoder.encode([t[a:b] for t, at in zip(texts, cuts) for a, b in zip(at, at[1:])]))
        parts = [[next(leaves) for _ in at[1:]] for at in cuts]
        while any(len(p) > 1 for p in parts):
            long = [k for k, p in enumerate(parts) if len(p) > 1]
            joins = [(texts[k], *cuts[k][i : i + 3], *parts[k][i : i + 2]) for k in long for i in range(0, len(parts[k]), 2)]
            joined = iter(self._join(joins))
            for k in long:
                parts[k] = [next(joined) for _ in parts[k][::2]]
                cuts[k] = cuts[k][::2]
        return [p[0] for p in parts]

    def _join(self, joins: list[tuple]) -> list[np.ndarray]:
        """Each join is a text, the start, cut and end of two neighbours in it, and their ids."""
        done: list = [None] * len(joins)
        size, open_ = self._window, list(range(len(joins)))
        while open_:
            bounds = [(max(joins[k][1], joins[k][2] - size), min(joins[k][3], joins[k][2] + size)) for k in open_]
            both = self._encoder.encode([joins[k][0][a:b] for k, (a, b) in zip(open_, bounds)])
            left = self._encoder.encode([joins[k][0][a : joins[k][2]] for k, (a, _) in zip(open_, bounds)])
            right = self._encoder.encode([joins[k][0][joins[k][2] : b] for k, (_, b) in zip(open_, bounds)])
            for k, (a, b), ids, one, other in zip(open_, bounds, both, left, right):
                _, start, _, end, before, after = joins[k]
                done[k] = self._spliced(
                    before, ids, after, self._bytes[one].sum(), self._bytes[other].sum(), a == start, b == end
                )
            open_ = [k for k in open_ if done[k] is None]
            size *= 2
        return done

    def _spliced(
        self, before: np.ndarray, ids: np.ndarray, after: np.ndarray, left: int, right: int, from_start: bool, to_end: bool
    ) -> np.ndarray | None:
        """Both neighbours with the window's ids between them, or None if the window agrees with one of them nowhere.

        Places are counted in bytes without white space: on the left from the
        start of the window, on the right from its end.
        """
        ends = np.flatnonzero(self._ends[ids]) + 1
        place = np.append(0, np.cumsum(self._bytes[ids]))
        first, last = (0, 0), (len(ids), len(after))
        if not from_start:
            tail = before[-2 * left - 1 :]
            own = np.flatnonzero(self._ends[tail])[:-UNSURE_WORDS] + 1
            own_place = left - np.append(0, np.cumsum(self._bytes[tail][::-1]))[::-1][own]
            common, at, at_own = np.intersect1d(place[ends], own_place, assume_unique=True, return_indices=True)
            if not len(common):
                return None
            first = int(ends[at[-1]]), len(before) - len(tail) + int(own[at_own[-1]])
        if not to_end:
            head = after[: 2 * right + 1]
            own = np.flatnonzero(self._ends[head]) + 1
            own_place = right - np.cumsum(self._bytes[head])[own - 1]
            sure = ends[:-UNSURE_WORDS]
            common, at, at_own = np.intersect1d(place[-1] - place[sure], own_place, assume_unique=True, return_indices=True)
            if not len(common):
                return None
            last = int(sure[at[-1]]), int(own[at_own[-1]])
        if first[0] > last[0]:
            return None
        kept = after[last[1] :] if not to_end else after[:0]
        return np.concatenate([before[: first[1]], ids[first[0] : last[0]], kept])


def _in_slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= _SLICE_CHARS:
            yield part
            part, size = [], 0
    yield part


def encode_column(text: Column, definition: str) -> Column:
    """Token ids of ``text`` as binary, each a little-endian unsigned 32-bit integer; empty for empty and null texts."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(word_encoder(definition))
        for texts in batches:
            yield pa.array([ids.astype("<u4").tobytes() for part in _in_slices(texts) for ids in encoder.encode(part)], pa.binary())

    return encode(text)


def decode_column(ids: Column, definition: str) -> Column:
    """Text of token ids that ``encode_column`` made; null ids count as none."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = word_encoder(definition).tokenizer
        for rows in batches:
            lists = (np.frombuffer(row.as_py() or b"", "<u4").tolist() for row in rows)
            yield pa.array([tokenizer.decode(ids, skip_special_tokens=False) for ids in lists], pa.string())

    return decode(ids)


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) of every document, with the tokenizer file at the given path.

    Null and empty texts have no ids. Repeated rows stay; other columns are not read.
    """
    definition = read_tokenizer(tokenizer or tokenizer_path("word_bpe_49k.json"))
    return documents.select("doc_id", encode_column(F.col("text"), definition).alias("ids"))


def round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes the whole documents table: the number of ids, and digests of the ids and the decoded text."""
    documents = read_documents(spark, tables_dir)
    definition = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    return encode_documents(documents).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("ids"), definition), 256).alias("decoded_sha256"),
    )
