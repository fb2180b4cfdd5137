"""Time expressions: epoch milliseconds, tumbling windows and scan keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit value; the newest-first key is this minus the time.
MAX_LONG = 9223372036854775807
TIME_KEY_WIDTH = 19
SALT_BUCKETS = 32
# Last millisecond of the year 9999, up to which every reader knows the date,
# and the largest time whose microseconds a timestamp can hold.
MAX_DAY_MS = 253402300799999
MAX_TIMESTAMP_MS = MAX_LONG // 1000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_end_col(ts: Column | str, start: int | Column, size: int | Column) -> Column:
    """End label of the right-closed tumbling window holding ``ts``.

    Windows are anchored at ``start``: (start, start + w], (start + w, start + 2w]
    and so on, and a time equal to ``start`` joins the first window. Exact long
    arithmetic for ``ts >= start`` and ``w > 0``:
    ``start + w * max(1, ceil((ts - start) / w))``.
    """
    t = _c(ts)
    s = start if isinstance(start, Column) else F.lit(int(start))
    w = size if isinstance(size, Column) else F.lit(int(size))
    d = t - s
    whole = F.call_function("div", d, w)
    steps = whole + F.when(d % w > 0, F.lit(1)).otherwise(F.lit(0))
    # A label past the long range (a window size near 2**63) reads NULL
    # instead of failing the whole job under ANSI arithmetic.
    label = F.try_add(s, F.try_multiply(w, F.greatest(F.lit(1).cast("long"), steps)))
    return F.when(t.isNotNull(), label)


def window_end_text(label: Column, start: int | Column, size: int | Column) -> Column:
    """The window's end in decimal, also where it lies past the long range and ``label`` is NULL.

    Only one window of a search can end there: no time is late enough for the next one.
    """
    s, w = (x if isinstance(x, Column) else F.lit(int(x)) for x in (start, size))
    steps = F.call_function("div", F.lit(MAX_LONG) - s, w).cast("decimal(20,0)") + 1
    beyond = s.cast("decimal(20,0)") + (w.cast("decimal(20,0)") * steps).cast("decimal(20,0)")
    return F.coalesce(label.cast("string"), beyond.cast("decimal(20,0)").cast("string"))


def certain_label(label: Column | str) -> Column:
    """The label of a window as a long; an error if it lies past the long range."""
    return F.coalesce(_c(label), F.raise_error(F.lit("a window ends past the largest BIGINT; use a smaller window size")).cast("long"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The UTC timestamp of a time, NULL where no timestamp can hold it."""
    t = _c(ms)
    return F.when(t.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(t))


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(_c(ts))


def salt_col(post_id: Column | str, buckets: int = SALT_BUCKETS) -> Column:
    """Two-digit salt bucket '00'..'31' from the post id, taken non-negative."""
    return F.lpad(F.pmod(_c(post_id), F.lit(buckets)).cast("string"), 2, "0")


def time_key_col(ts: Column | str) -> Column:
    """Newest-first scan key: MAX_LONG - time, zero-padded to 19 digits."""
    t = _c(ts)
    key = F.lpad((F.lit(MAX_LONG) - t).cast("string"), TIME_KEY_WIDTH, "0")
    return F.when(t >= 0, key)


def time_key(ts: int) -> str:
    return str(MAX_LONG - int(ts)).rjust(TIME_KEY_WIDTH, "0")


def day_col(ts: Column | str) -> Column:
    """UTC date of an epoch-millisecond time; NULL for NULL and negative times and those past the year 9999."""
    t = _c(ts)
    return F.when(t.between(0, MAX_DAY_MS), F.to_date(F.timestamp_millis(t)))


def utc_date(ms: int) -> _dt.date:
    return (_dt.datetime(1970, 1, 1) + _dt.timedelta(milliseconds=int(ms))).date()
