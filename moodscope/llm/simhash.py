"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
# Shingles whose bits are summed at once, so very long texts need little memory.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space and A-Z count as a-z. A shingle is
    ``shingle`` words in a row, joined by one space and hashed by XXH64; repeats
    count. A shorter text is one shingle. A text without words, or a null, has
    fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    end = np.cumsum(size)
    start = end - size
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    spans = zip(start[: len(words) - shingle + 1].tolist(), (end[shingle - 1 :] - 1).tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    for k in range(0, len(hashes), _BLOCK):
        part = hashes[k : k + _BLOCK]
        bits += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of ``text`` as a BIGINT with the same 64 bits."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(x.as_py(), shingle) for x in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprint(text)
