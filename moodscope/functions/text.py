"""Text cleaning as native Spark column expressions.

Post text and watch-list terms are cleaned in *content* mode, search queries
in *keyword* mode (which keeps symbols so regular-expression operators
survive). Every stage is a ``translate`` or ``regexp_replace``, so the whole
cleaning runs in the JVM inside whole-stage code generation; no Python UDF.

Stages, in order:

1. fold accents of a fixed table (case kept)
2. lower-case A to Z and Ñ
3. strip URL-like text and the words glued to it
4. strip a fixed set of punctuation
5. strip every other symbol (content mode only)
6. squeeze white space and trim
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accent fold table: each accented letter on the left becomes the ASCII letter
# at the same place on the right. Lower-case u-diaeresis is deliberately not in
# the table (it stays as it is), while the upper-case one folds to U.
ACCENTED = "áàäéèëíìïóòöúùñÁÀÄÉÈËÍÌÏÓÒÖÚÙÜÑçÇ"
UNACCENTED = "aaaeeeiiiooouunAAAEEEIIIOOOUUUNcC"

# Lower-casing covers the ASCII capitals and Ñ only, not full Unicode.
UPPER = "ABCDEFGHIJKLMNÑOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnñopqrstuvwxyz"

# URL-like text: optional scheme, a host with a dot and a 2-6 letter suffix,
# then a path that may hold spaces (so it swallows the following words).
URL_PATTERN = r"(?:https?://)?[0-9a-z.-]+\.[a-z.]{2,6}[/0-9a-z_ .-]*"

# The same matches in linear time: without a scheme, a host is only tried from its
# first character on. Any match from a later one would also succeed from there.
_URL_LINEAR = URL_PATTERN.replace("(?:https?://)?", r"(?:https?://|(?<![0-9a-z.-]))")

# The thirteen punctuation characters replaced by a space.
PUNCTUATION = ".,/:;()#?¿!¡'"

# Characters a cleaned post may hold (besides the space).
SYMBOL_PATTERN = r"[^a-z0-9_ ]"

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"\s+"

# Java String.trim(): every code point up to U+0020 at either end.
# (\z is the very end; $ would also match before a final line separator.)
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The search pattern pads the cleaned query with optional separators.
SEARCH_PAD = r"[\s:,;.?!]*"


def _fold_lower_maps() -> tuple[str, str]:
    """One translate that folds accents and lower-cases in a single pass.

    Folding only produces ASCII letters, and lower-casing maps the ASCII
    capitals, so applying the composed map per character equals the two
    stages in sequence.
    """
    lower_of = dict(zip(UPPER, LOWER))
    src, dst = [], []
    for a, b in zip(ACCENTED, UNACCENTED):
        src.append(a)
        dst.append(lower_of.get(b, b))
    for a, b in zip(UPPER, LOWER):
        if a not in src:
            src.append(a)
            dst.append(b)
    return "".join(src), "".join(dst)


_FOLD_LOWER_SRC, _FOLD_LOWER_DST = _fold_lower_maps()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents_col(c: Column | str) -> Column:
    return F.translate(_col(c), ACCENTED, UNACCENTED)


def lowercase_ascii_col(c: Column | str) -> Column:
    return F.translate(_col(c), UPPER, LOWER)


def strip_urls_col(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), _URL_LINEAR, " ")


def strip_punctuation_col(c: Column | str) -> Column:
    return F.translate(_col(c), PUNCTUATION, " " * len(PUNCTUATION))


def strip_symbols_col(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), SYMBOL_PATTERN, " ")


def squeeze_spaces_col(c: Column | str) -> Column:
    squeezed = F.regexp_replace(_col(c), WHITESPACE_RUN, " ")
    return F.regexp_replace(squeezed, CONTROL_EDGES, "")


def _strip_urls_if_dotted(text: Column) -> Column:
    """Stage 3, skipped for text without a '.', which no URL match can lack.

    The check is a plain substring search; it spares the backtracking URL
    scan for the posts that cannot contain one, with the same result.
    """
    return F.when(F.instr(text, ".") > 0, F.regexp_replace(text, _URL_LINEAR, " ")).otherwise(text)


def normalize_text_col(c: Column | str) -> Column:
    """Content mode, stages 1-6.

    After stage 2 the text has no ASCII capitals, and stages 4-6 together leave
    the runs of ``[a-z0-9_]`` with one space between them. Picking these runs takes
    a tenth of the time of replacing everything else.
    """
    folded = F.translate(_col(c), _FOLD_LOWER_SRC, _FOLD_LOWER_DST)
    no_urls = _strip_urls_if_dotted(folded)
    return F.array_join(F.regexp_extract_all(no_urls, F.lit(r"[a-z0-9_]+"), 0), " ")


def normalize_query_col(c: Column | str) -> Column:
    """Keyword mode: stages 1-4 and 6; symbols such as ``+ | [ ] ^ $`` stay."""
    folded = F.translate(_col(c), _FOLD_LOWER_SRC, _FOLD_LOWER_DST)
    no_urls = _strip_urls_if_dotted(folded)
    separators = r"[\s" + PUNCTUATION + r"]+"
    squeezed = F.regexp_replace(no_urls, separators, " ")
    return F.regexp_replace(squeezed, CONTROL_EDGES, "")


def search_pattern_col(cleaned_query: Column | str) -> Column:
    """The unanchored search pattern built from a cleaned query."""
    return F.concat(F.lit(SEARCH_PAD), _col(cleaned_query), F.lit(SEARCH_PAD))


def search_pattern(cleaned_query: str) -> str:
    return SEARCH_PAD + cleaned_query + SEARCH_PAD


def pattern_is_valid_col(pattern: Column | str) -> Column:
    """True when the text compiles as a Java regular expression, else False.

    ``try_reflect`` calls ``java.util.regex.Pattern.compile`` inside the
    executors and yields NULL when it throws, so a table of patterns is
    validated in parallel with exactly the regex engine ``rlike`` uses.
    """
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), _col(pattern)
    )
    return compiled.isNotNull()


def _apply(df: DataFrame, column: str, fn) -> DataFrame:
    return df.withColumn(column, fn(F.col(column)))


def fold_accents(df: DataFrame, column: str) -> DataFrame:
    """Stage 1: replace the letters of the fold table, keeping case."""
    return _apply(df, column, fold_accents_col)


def lowercase_ascii(df: DataFrame, column: str) -> DataFrame:
    """Stage 2: lower-case A-Z and Ñ, nothing else."""
    return _apply(df, column, lowercase_ascii_col)


def strip_urls(df: DataFrame, column: str) -> DataFrame:
    """Stage 3: replace each URL-like match with one space."""
    return _apply(df, column, strip_urls_col)


def strip_punctuation(df: DataFrame, column: str) -> DataFrame:
    """Stage 4: replace each of the thirteen punctuation characters with a space."""
    return _apply(df, column, strip_punctuation_col)


def strip_symbols(df: DataFrame, column: str) -> DataFrame:
    """Stage 5: replace every code point outside a-z, 0-9, '_' and space."""
    return _apply(df, column, strip_symbols_col)


def squeeze_spaces(df: DataFrame, column: str) -> DataFrame:
    """Stage 6: collapse white-space runs and trim control characters."""
    return _apply(df, column, squeeze_spaces_col)


def normalize_text(df: DataFrame, column: str) -> DataFrame:
    """Content mode cleaning of a column (posts and watch-list terms)."""
    return _apply(df, column, normalize_text_col)


def normalize_queries(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Keyword mode cleaning of a column (search queries)."""
    return df.withColumn(output or column, normalize_query_col(F.col(column)))
