"""Object-key path expressions.

Keys are '/'-separated paths, compared exactly and never URL-decoded.  A key
``a/b/c.csv`` has the segments ``a``, ``b`` and ``c.csv``; empty segments
count, so ``a/b/`` has three segments and ``a//b`` has an empty middle one.
These use plain string functions rather than regular expressions where they
can, since they run once per log record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leaf(key: Column) -> Column:
    """Text after the last '/': the whole key without one, '' if it ends in '/'."""
    return F.substring_index(key, "/", -1)


def prefix(key: Column) -> Column:
    """Key up to and including its last '/', or '' if it has none."""
    return key.substr(F.lit(1), F.length(key) - F.length(leaf(key)))


def slash_count(key: Column) -> Column:
    return F.length(key) - F.length(F.replace(key, F.lit("/"), F.lit("")))


def depth(key: Column) -> Column:
    """Number of segments, empty ones included: one more than the slashes."""
    return slash_count(key) + F.lit(1)


def segments(key: Column) -> Column:
    """All segments of a key as ``array<string>``, empty ones kept."""
    return F.split(key, "/", -1)


def segment(key: Column, position: int, missing: str | None = None) -> Column:
    """Segment at a 1-based position.

    A key with fewer segments gives NULL, or ``missing`` when it is given
    (``''`` reproduces SQL engines whose ``split_part`` returns empty text).
    """
    part = F.get(segments(key), position - 1)
    if missing is None:
        return part
    return F.when(key.isNull(), F.lit(None)).otherwise(F.coalesce(part, F.lit(missing)))


def node_type(name: Column) -> Column:
    """Heuristic type of a path segment.

    ``file`` if the name contains a dot; else ``partition`` if it contains an
    encoded ``%25`` with at least one character on each side (a ``%253D``
    written ``name=value`` folder); else ``folder``.
    """
    return (
        F.when(name.contains("."), F.lit("file"))
        .when(name.rlike(r"(?s).%25."), F.lit("partition"))
        .otherwise(F.lit("folder"))
    )


def client_family(useragent: Column) -> Column:
    """Leading product name of a user agent, e.g. ``sdk-java`` or ``-``.

    One leading quote is dropped, then the longest run of characters other
    than '/', space and '"' is kept.
    """
    return F.regexp_extract(useragent, r'^"?([^/ "]*)', 1)


def is_client_error(httpstatus: Column) -> Column:
    """Three-digit status starting with 4."""
    return F.coalesce(httpstatus.rlike(r"^4[0-9][0-9]$"), F.lit(False))


def is_server_error(httpstatus: Column) -> Column:
    """Three-digit status starting with 5."""
    return F.coalesce(httpstatus.rlike(r"^5[0-9][0-9]$"), F.lit(False))
