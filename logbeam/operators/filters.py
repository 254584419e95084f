"""Row filters, lookups, sorts and limits over the access-log table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def on_dates(logs: DataFrame, dates: Iterable) -> DataFrame:
    """Rows whose ``requestdate`` is one of ``dates`` (ISO text or dates).

    Filtering on the partition column itself lets Spark prune whole
    date folders of a partitioned table.
    """
    days = [_as_date(d) for d in dates]
    return logs.where(F.col("requestdate").isin(days))


def filter_requests(
    df: DataFrame,
    include: dict[str, Sequence[str]] | None = None,
    exclude: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Exact-match include and exclude lists per column.

    ``include={'operation': [...]}`` keeps rows whose value is listed;
    ``exclude`` drops listed values and, like SQL ``NOT IN``, NULLs too.
    """
    cond = F.lit(True)
    for column, values in (include or {}).items():
        cond = cond & F.col(column).isin(list(values))
    for column, values in (exclude or {}).items():
        cond = cond & ~F.col(column).isin(list(values))
    return df.where(F.coalesce(cond, F.lit(False)))


def request_lookup(logs: DataFrame, request_id: str) -> DataFrame:
    """Every record carrying one request ID, with its time, key, size, client and referrer."""
    return logs.where(F.col("requestid") == F.lit(request_id)).select(
        "requestid", "requestdatetime", "key", "objectsize", "useragent", "referrer"
    )


def sort_requests(df: DataFrame, by: Sequence[str] = ("requesttimestamp",)) -> DataFrame:
    """Global ascending sort on ``by``, NULLs first.

    Spark range-partitions the rows on the sort key.  A row-position
    tiebreaker is added to that key, so rows sharing one time (a burst,
    or all untimed rows) are spread over several range partitions instead
    of landing in one task; the order among equal times is unspecified.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in by], F.monotonically_increasing_id())


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` Spark plans a top-k, not a full sort."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
