"""Author weights from who mentions whom.

An author counts for more when authors who count for much mention them. The
weights solve one linear equation per author, found by repeated steps over the
links. A step joins the links with the weights of the authors who mention, and
sums per mentioned author; authors nobody mentions share one common value and
need no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.operators.skew import bounded_join
from moodscope.operators.terms import BROADCAST_MAX_AUTHORS

# Share of an author's weight that passes on along its links.
PASSED_ON = 0.85
# Steps that run as one job, and the mean change per author at which they end.
STEPS_PER_JOB = 5
TOLERANCE = 1e-11

# A mention starts the text or follows white space, and ends before white space.
MENTION = r"(?<!\S)@(\S+)"
CLOSING_MARKS = ".,:;!?)"


def mention_links(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs of authors, where src mentions dst in a post; nobody links to themselves."""
    names = F.explode(F.regexp_extract_all("content", F.lit(MENTION), 1))
    mentions = posts.where(F.col("content").contains("@")).select(F.col("nick").alias("src"), names.alias("name"))
    pairs = mentions.select("src", F.rtrim("name", F.lit(CLOSING_MARKS)).alias("dst")).where("dst <> '' AND src <> dst").distinct()
    return pairs.join(authors.select(F.col("nick").alias("dst")), "dst", "left_semi").select("src", "dst")


def author_relevance(posts: DataFrame) -> DataFrame:
    """(nick, relevance) of every author; relevance averages 1.

    An author without links passes weight on to all authors alike. Rows without
    a nick have no author. The session needs a checkpoint folder.
    """
    authors = posts.where(F.col("nick").isNotNull()).select("nick").distinct().checkpoint()
    links = mention_links(posts, authors).checkpoint()
    out = links.groupBy("src").agg((F.lit(1.0) / F.count("*")).alias("share"))
    ends = out.select(F.col("src").alias("dst"), F.lit(True).alias("passes"))
    # Each link carries the share it passes on, and whether the author it leads to has links.
    links = links.join(out, "src").join(ends, "dst", "left").select("src", "dst", "share", F.col("passes").isNotNull().alias("passes"))
    links = links.checkpoint()

    total, linking = authors.count(), out.count()
    mentioned = links.groupBy("dst", "passes").agg(F.lit(1.0).alias("r")).withColumnRenamed("dst", "nick").checkpoint()
    rows, passing = mentioned.agg(F.count("*"), F.count_if("passes")).first()
    others, others_stuck = total - rows, total - rows - (linking - passing)
    other, scale, stuck = 1.0, 1.0, float(total - linking)  # value of the authors nobody mentions; sum over those without links
    change = 1.0
    while rows and change > TOLERANCE:
        base = 1 - PASSED_ON + PASSED_ON * stuck / total
        weights = mentioned.select("nick", (F.col("r") * scale).alias("r"))
        for _ in range(STEPS_PER_JOB):
            known = weights.select(F.col("nick").alias("src"), "r")
            met = bounded_join(links, known, ["src"], "left", rows, BROADCAST_MAX_AUTHORS, salt_on=["dst"])
            passed = met.groupBy("dst", "passes").agg(F.sum(F.coalesce("r", F.lit(other)) * F.col("share")).alias("r"))
            weights = passed.select(F.col("dst").alias("nick"), "passes", (base + PASSED_ON * F.col("r")).alias("r"))
            other = base
        before, old_scale, mentioned = mentioned, scale, weights.checkpoint()
        both = mentioned.join(before.select("nick", F.col("r").alias("old")), "nick")
        sums = both.agg(F.sum("r"), F.coalesce(F.sum(F.when(~F.col("passes"), F.col("r"))), F.lit(0.0)), F.sum(F.abs(F.col("r") - F.col("old") * old_scale)))
        all_r, stuck_r, moved = sums.first()
        scale = total / (all_r + others * other)
        change = moved / total + abs(scale - 1)
        stuck, other = scale * (stuck_r + others_stuck * other), scale * other
    found = mentioned.select("nick", (F.col("r") * scale).alias("r"))
    return authors.join(found, "nick", "left").select("nick", F.coalesce("r", F.lit(other)).alias("relevance"))
