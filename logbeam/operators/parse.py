"""Raw log lines to the typed access-log row.

``parse_access_logs`` is the line parser as a table-to-table Spark job: one
tokenizing regular-expression call per line, then positional picks, casts
and time parsing, all as built-in expressions.  The tokens are emitted
through a one-element ``explode`` so that later filters cannot be pushed
below the tokenizer and copy the regular expression into every predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions import lines
from logbeam.schema import (
    ACCESS_LOG_COLUMNS,
    METRIC_FIELDS,
    RAW_FIELDS,
    REQUEST_TIME_FORMAT,
)

MALFORMED_MODES = ("keep", "drop", "flag")


def _raw_field(tokens: Column, valid: Column, position: int, name: str) -> Column:
    value = lines.token(tokens, position)
    if name == "requestdatetime":
        value = lines.unbracket(value)
    return F.when(valid, value).otherwise(F.lit(""))


def parse_access_logs(
    raw: DataFrame,
    on_malformed: str = "keep",
    line_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse one log line per row into the 30 access-log columns.

    ``keep`` names input columns carried through (e.g. file and line number).
    Lines that do not match the grammar become blank rows: every text field
    and ``requesturi_operation`` is ``''`` and every other column NULL.
    ``on_malformed`` picks what happens to them: ``keep`` keeps the blank
    rows, ``drop`` removes them, ``flag`` keeps them and adds the original
    line as ``_corrupt_record`` (NULL on good rows).  A boolean
    ``malformed`` column marks blank rows in every mode.
    """
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}")
    keep = list(keep)
    tokenized = raw.select(
        *keep,
        F.col(line_col).alias("_line"),
        F.explode(F.array(lines.tokenize(F.col(line_col)))).alias("_tokens"),
    )
    tokens = F.col("_tokens")
    with_valid = tokenized.withColumn("_valid", lines.is_valid_line(tokens))
    valid = F.col("_valid")

    fields = []
    for pos, name in enumerate(RAW_FIELDS, start=1):
        text = _raw_field(tokens, valid, pos, name)
        if name in METRIC_FIELDS:
            text = F.when(valid, text.try_cast("long"))
        fields.append(text.alias(name))
    staged = with_valid.select(*keep, "_line", "_valid", *fields)

    words = F.split(F.col("request"), " ", -1)
    ts = request_time(F.col("requestdatetime"))
    typed = staged.select(
        *keep,
        "_line",
        "_valid",
        *RAW_FIELDS,
        F.when(F.col("_valid"), F.get(words, 0)).otherwise(F.lit("")).alias(
            "requesturi_operation"
        ),
        F.when(F.col("_valid"), F.get(words, 1)).alias("requesturi_key"),
        F.when(F.col("_valid"), F.get(words, 2)).alias("requesturi_httpprotoversion"),
        F.when(F.col("_valid"), ts).alias("requesttimestamp"),
    ).withColumns(
        {
            "requestdate": F.to_date("requesttimestamp"),
            "requesthour": F.hour("requesttimestamp"),
            "malformed": ~F.col("_valid"),
        }
    )

    out = [*keep, *ACCESS_LOG_COLUMNS, "malformed"]
    if on_malformed == "drop":
        return typed.where(F.col("_valid")).select(*out)
    if on_malformed == "flag":
        corrupt = F.when(~F.col("_valid"), F.col("_line")).alias("_corrupt_record")
        return typed.select(*out, corrupt)
    return typed.select(*out)


def split_request(df: DataFrame, strip_quotes: bool = False) -> DataFrame:
    """Recompute the three request-line words from ``request``.

    Words keep their quotes (``"GET`` and ``HTTP/1.1"``) unless
    ``strip_quotes`` is set.  A bare ``-`` gives ``('-', NULL, NULL)``.
    """
    request = F.col("request")
    if strip_quotes:
        request = F.regexp_replace(request, r'^"|"$', "")
    words = F.split(request, " ", -1)
    return df.withColumns(
        {
            "requesturi_operation": F.get(words, 0),
            "requesturi_key": F.get(words, 1),
            "requesturi_httpprotoversion": F.get(words, 2),
        }
    )


def cast_metrics(df: DataFrame) -> DataFrame:
    """Cast the metric columns present in ``df`` to long; non-numbers become NULL."""
    return df.withColumns({c: F.col(c).try_cast("long") for c in METRIC_FIELDS if c in df.columns})


def request_time(text: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss Z`` text as a timestamp, NULL if not a real time."""
    return F.try_to_timestamp(text, F.lit(REQUEST_TIME_FORMAT))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add request timestamp, UTC date and UTC hour from ``requestdatetime``."""
    ts = request_time(F.col("requestdatetime"))
    return df.withColumn("requesttimestamp", ts).withColumns(
        {
            "requestdate": F.to_date("requesttimestamp"),
            "requesthour": F.hour("requesttimestamp"),
        }
    )


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add UTC ``requestyear``, ``requestmonth`` and ``requestday``.

    They are read again from the ``requestdatetime`` text with its offset,
    so they are NULL wherever that text is not a real time.
    """
    seconds = F.unix_timestamp(request_time(F.col("requestdatetime")))
    # days since 1970 in UTC, whatever the session's time zone
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return df.withColumns(
        {
            "requestyear": F.year(day),
            "requestmonth": F.month(day),
            "requestday": F.dayofmonth(day),
        }
    )
