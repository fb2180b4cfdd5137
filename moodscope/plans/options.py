"""Job options and their defaults.

Defaults: query '.', which cleans to the empty pattern and matches every
post; language 'en'; the range
1500000000000 to 1600000000000 ms; 15-minute windows; tag 'untagged'.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

DEFAULT_JOB_ID = "unnamed"
DEFAULT_QUERY = "."
DEFAULT_LANGUAGE = "en"
DEFAULT_START = 1500000000000
DEFAULT_STOP = 1600000000000
DEFAULT_WINDOW = 900000
DEFAULT_TAG = "untagged"

# Clock of the watch-list schedule: a run every six hours.
SIX_HOURS_MS = 21600000


@dataclass(frozen=True)
class SearchOptions:
    job_id: str = DEFAULT_JOB_ID
    search_query: str | None = DEFAULT_QUERY
    language: str = DEFAULT_LANGUAGE
    start_timestamp: int = DEFAULT_START
    stop_timestamp: int = DEFAULT_STOP
    window_size: int = DEFAULT_WINDOW
    job_tag: str | None = DEFAULT_TAG

    def with_(self, **kw) -> "SearchOptions":
        return replace(self, **kw)
