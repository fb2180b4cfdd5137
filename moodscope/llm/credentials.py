"""Finds credentials, and tells live-looking ones from examples that everyone copies.

A key pasted from a tutorial shows up in the repositories of many owners, a
real one only where its owner put it. So each candidate value is hashed, and
the independent owners that hold it are counted over the whole corpus. An owner
who merely has a copy of another one's document is not independent: a live key
stays live however often its document is copied. Candidates are always
reported, those that many owners hold as copied examples.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import read_documents
from moodscope.operators.skew import salted_join
from moodscope.session import checkpoint_dir

KINDS = ("assign", "access", "hex", "random")
# From this many independent owners on, a value is an example that was copied.
COPIED_OWNERS = 5

# Pattern of each kind, the group that holds the secret value, and its least length.
_PATTERNS = (
    (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    (r"AKIA[A-Z0-9]{12,}", 0, 16),
    (r"[0-9a-f]{32,}", 0, 32),
    (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
)


# Share of characters from which on capitals, small letters, digits and signs alternate as they do in a random key.
_RANDOM_CHANGES = 0.5


def _is_path(value: Column) -> Column:
    """True for file and web paths: words between slashes, not random characters."""
    changes = F.regexp_count(value, F.lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"))
    return F.contains(value, F.lit("/")) & (changes < _RANDOM_CHANGES * F.char_length(value))


def _spans(text: Column, kind: int) -> Column:
    """Spans of one kind as an array of (start, kind, end, value), from left to right.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    pattern, group, least = _PATTERNS[kind]
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = match if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:bigint>>")
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(match)).alias("gap"), match.alias("match"), value.alias("value"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(x["value"]).alias("value"))
        holds = F.char_length(x["value"]) >= least
        if KINDS[kind] == "random":
            holds = holds & ~_is_path(x["value"])
        kept = F.when(holds, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    # Most texts have no digit, and are spared the costly pattern that needs one.
    present = text.rlike(pattern) if kind != 3 else text.rlike("[0-9]") & text.rlike(pattern)
    return F.when(present, found).otherwise(none)


def _count(spans: Column, kind: int) -> Column:
    """Number of the spans that are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, in order."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def _sketch(text: Column) -> Column:
    """The least and the greatest hash of three words in a row; near copies of a text share one of them at least."""

    def hashes(words: Column) -> Column:
        return F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)))

    # Each array of one element binds its value to a name, so that it is computed once.
    words = F.array(F.split(text, r"\s+"))
    return F.transform(F.transform(words, hashes), lambda h: F.struct(F.array_min(h).alias("least"), F.array_max(h).alias("most")))[0]


def ownership(candidates: DataFrame) -> DataFrame:
    """(value, owners): how many independent owners hold each value of (value, owner, least, most).

    Documents that share ``least`` or ``most`` are copies, and count for the
    smallest owner among them only.
    """
    held = candidates.groupBy("value", "least", "most").agg(F.min("owner").alias("owner")).checkpoint()
    first = held
    for side in ("least", "most"):
        smallest = held.groupBy("value", side).agg(F.min("owner").alias(f"first_{side}"))
        first = salted_join(first, smallest, ["value", side], buckets=8)
    original = (F.col("owner") == F.col("first_least")) & (F.col("owner") == F.col("first_most"))
    return first.where(original).select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))


def find_credentials(documents: DataFrame, owner: str = "source", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Credentials in every document.

    Returns doc_id, the number of spans in each known format, base_sha256 (a
    digest of the list of these spans), spans (all of them, as
    ``kind:start:end`` in code points, end exclusive), copied (those of them
    that are copied examples), and how many look live or are copied examples.
    Null and empty texts have none. A null owner counts as one of its own.
    Repeated rows stay.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(_spans(text, k) for k in range(3)))
    scanned = (
        documents.select("doc_id", F.xxhash64(owner).alias("owner"), text.alias("text"), known.alias("known"), _spans(text, 3).alias("random"))
        .select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "known",
            F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))).alias("random"),
            F.when((F.size("known") > 0) | (F.size("random") > 0), _sketch(F.col("text"))).alias("sketch"),
        )
        .checkpoint()
    )
    candidates = scanned.select("row", "owner", "sketch.*", F.inline(F.concat("known", "random")))
    used = salted_join(candidates.drop("owner", "least", "most"), ownership(candidates), ["value"], salt_on=["row", "start"])
    live = F.col("owners") < copied_owners
    judged = used.groupBy("row").agg(
        F.count_if(live).alias("n_live"),
        F.count_if(~live).alias("n_copied"),
        F.collect_list(F.when(~live, F.struct("start", "kind", "end", "value"))).alias("copied"),
    )
    counts = [_count(F.col("known"), k).alias(f"n_{KINDS[k]}") for k in range(3)]
    return scanned.join(judged, "row", "left").select(
        "doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.concat("known", "random")).alias("spans"),
        F.coalesce(_listed(F.col("copied")), F.lit("")).alias("copied"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in the whole documents table; a document's source counts as its owner."""
    return find_credentials(read_documents(spark, tables_dir))
