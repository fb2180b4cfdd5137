"""SQL fragments used to state what a job returns in plain SQL.

Each job module keeps, beside its code, a DuckDB SQL text over the same
tables (registered as views under their names) that computes the job's
result a second, independent way; the test-suite compares the two. These
fragments spell the cleaning stages in that dialect.
"""

from __future__ import annotations

from moodscope.functions import text as T


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


FOLD_LOWER_SRC = T._FOLD_LOWER_SRC
FOLD_LOWER_DST = T._FOLD_LOWER_DST


def sql_normalize_text(expr: str) -> str:
    folded = f"translate({expr}, {_q(FOLD_LOWER_SRC)}, {_q(FOLD_LOWER_DST)})"
    no_urls = f"regexp_replace({folded}, {_q(T.URL_PATTERN)}, ' ', 'g')"
    return f"trim(regexp_replace({no_urls}, '[^a-z0-9_]+', ' ', 'g'))"


def sql_normalize_query(expr: str) -> str:
    folded = f"translate({expr}, {_q(FOLD_LOWER_SRC)}, {_q(FOLD_LOWER_DST)})"
    no_urls = f"regexp_replace({folded}, {_q(T.URL_PATTERN)}, ' ', 'g')"
    squeezed = f"regexp_replace({no_urls}, {_q('[\\s' + T.PUNCTUATION + ']+')}, ' ', 'g')"
    return f"regexp_replace({squeezed}, {_q(T.CONTROL_EDGES)}, '', 'g')"


def sql_search_match(content_expr: str, cleaned_query: str) -> str:
    pattern = T.search_pattern(cleaned_query)
    return f"regexp_matches({sql_normalize_text(content_expr)}, {_q(pattern)})"


def sql_window_end(ts: str, start: int, size: int) -> str:
    return f"({start} + {size} * greatest(1, ({ts} - {start} + {size} - 1) // {size}))"


def sql_metrics(sent: str = "sentiment_sum", m: str = "matches", pos: str = "pos_matches", neg: str = "neg_matches") -> str:
    """The eight metrics in report order over totals columns."""
    return f"""
      coalesce(({sent}::DOUBLE / nullif({m}, 0) + 1) / 2, 0.0) AS polarity,
      {m}::BIGINT AS matches,
      ({pos} + {neg})::BIGINT AS pol_matches,
      ({m} - {pos} - {neg})::BIGINT AS neutral_matches,
      {pos}::BIGINT AS pos_matches,
      coalesce({pos}::DOUBLE / nullif({pos} + {neg}, 0), 0.0) AS pos_pol_ratio,
      {neg}::BIGINT AS neg_matches,
      coalesce({neg}::DOUBLE / nullif({pos} + {neg}, 0), 0.0) AS neg_pol_ratio"""


def sql_totals(sentiment: str = "sentiment") -> str:
    return f"""
      coalesce(sum({sentiment}), 0)::BIGINT AS sentiment_sum,
      count(*)::BIGINT AS matches,
      count(*) FILTER (WHERE {sentiment} > 0)::BIGINT AS pos_matches,
      count(*) FILTER (WHERE {sentiment} < 0)::BIGINT AS neg_matches"""


def quote(s: str) -> str:
    return _q(s)
