"""moodscope: sentiment analytics over large tables of scored microblog posts.

The library answers two questions over posts that already carry a sentiment
score:

* search: for posts in one language and time range that match a query, what
  is the sentiment per time window and overall?
* watch-list: for every stored term, what is the sentiment of the posts that
  mentioned it since the last run?

Everything is a plain ``DataFrame -> DataFrame`` function built from Spark's
native expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and pipelines the text work inside whole-stage code generation.
"""

__version__ = "0.1.0"
