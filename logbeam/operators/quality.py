"""Column completeness and rule-based data-quality checks.

A completeness rule says a column must be present on every row.  Rules
come from a small configuration table (``rule_id``, ``check_name``,
``check_level``, ``column_name``, ``missing_values``); all rules are
evaluated in one pass over the data as one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACEHOLDERS = ("", "-")


def _present(df: DataFrame, column: str, missing: Sequence[str]) -> Column:
    col = F.col(f"`{column}`")
    ok = col.isNotNull()
    if missing and isinstance(df.schema[column].dataType, T.StringType):
        ok = ok & ~col.isin(list(missing))
    return ok


def completeness(
    df: DataFrame, columns: Iterable[str] | None = None, missing: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Per column, the share of rows where it is present.

    ``non_null_share`` counts NULL as missing; ``present_share`` also counts
    the string values in ``missing`` (exact, no trimming; default ``''`` and
    ``'-'``).  Non-string columns have equal shares.  With no rows both
    shares are NULL.  One aggregate computes every column at once.
    """
    columns = list(columns) if columns is not None else df.columns
    total = F.count(F.lit(1))
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.try_divide(F.count_if(_present(df, c, ())), total).alias(f"n{i}"))
        aggs.append(F.try_divide(F.count_if(_present(df, c, missing)), total).alias(f"p{i}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("double").alias("non_null_share"),
                F.col(f"p{i}").cast("double").alias("present_share"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def _resolve(columns: Sequence[str], name: str) -> str | None:
    wanted = name.strip().lower()
    for c in columns:
        if c.lower() == wanted:
            return c
    return None


STATUS_RANK = {"Success": 0, "Warning": 1, "Error": 2}


def verify(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate completeness rules over ``df``; a status per rule, check and overall.

    A rule names a column of ``df`` (surrounding spaces ignored, case
    ignored) and optional ``missing_values`` that also count as missing
    for string columns.  A constraint passes only at completeness 1.0; an
    unknown column or an empty table gives NULL completeness and a
    failure.  A check is ``Success`` if all its rules pass, else ``Error``
    if a failing rule has level ``Error``, else ``Warning``.  The overall
    status is the worst check status.

    The rule table is configuration: its rows are read to build one
    aggregate over ``df``; the data itself never leaves the executors.
    """
    spec = rules.select("rule_id", "column_name", "missing_values").collect()
    total = F.count(F.lit(1))
    values = []
    for rule in spec:
        column = _resolve(df.columns, rule.column_name)
        if column is None:
            share = F.lit(None).cast("double")
        else:
            missing = [m for m in (rule.missing_values or []) if m is not None]
            share = F.try_divide(F.count_if(_present(df, column, missing)), total).cast("double")
        values.append(F.struct(F.lit(rule.rule_id).cast("int").alias("rule_id"), share.alias("completeness")))
    if values:
        shares = df.agg(F.array(*values).alias("shares")).select(F.inline("shares"))
    else:
        shares = rules.sparkSession.createDataFrame([], "rule_id int, completeness double")

    constraint = F.when(F.col("completeness") == F.lit(1.0), F.lit("Success")).otherwise(F.lit("Failure"))
    failed_level = F.when(F.col("constraint_status") == "Failure", F.col("check_level"))
    rank = F.when(failed_level == "Error", 2).when(failed_level.isNotNull(), 1).otherwise(0)
    by_check = rules.select("rule_id", "check_name", "check_level", "column_name").join(
        F.broadcast(shares), "rule_id", "left"
    ).withColumn("constraint_status", constraint)
    # Windows over the rule rows only (one per rule), never over the data.
    check_rank = F.max(rank).over(Window.partitionBy("check_name"))
    overall_rank = F.max(rank).over(Window.partitionBy())
    return by_check.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "check_name",
        "check_level",
        "column_name",
        "completeness",
        "constraint_status",
        _status_name(check_rank).alias("check_status"),
        _status_name(overall_rank).alias("overall_status"),
    )


def _status_name(rank: Column) -> Column:
    return F.when(rank == 2, F.lit("Error")).when(rank == 1, F.lit("Warning")).otherwise(F.lit("Success"))


def failed_constraints(results: DataFrame) -> DataFrame:
    """Each failed constraint of :func:`verify` with a readable message."""
    shown = F.coalesce(F.format_string("%.4f", F.col("completeness")), F.lit("n/a (unknown column or no rows)"))
    message = F.format_string(
        "Completeness of column '%s' is %s; the check '%s' requires 1.0",
        F.col("column_name"),
        shown,
        F.col("check_name"),
    )
    return results.where(F.col("constraint_status") == "Failure").select(
        "rule_id", "check_name", "column_name", "completeness", message.alias("message")
    )
