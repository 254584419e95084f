"""End-to-end ingest jobs: raw day folders to the typed, partitioned log table.

Both jobs read every day folder of a date range in one scan, parse each
line once and write partitioned by request date and hour.  They differ in
the sink: ``repack_overwrite`` replaces the date-hour partitions its rows
fall in (so a rerun leaves the table unchanged), ``repack_append`` adds
rows to an existing catalog table (so a rerun duplicates them).

Folder membership, not request time, picks the lines: a late line from an
earlier day is written under its own request date and hour.  Note that
overwriting that hour then replaces what an earlier load wrote there;
:func:`logbeam.operators.audit.late_line_audit` reports such lines, and
:func:`repack_by_request_date` loads by request date instead, reading
neighbouring day folders so late lines are kept.

``replay_load_runs`` applies a list of such runs, ``merge_new_records``
adds only unseen records, and ``load_and_verify`` gates a load with the
completeness rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException, PySparkException

from logbeam.operators.audit import row_digest
from logbeam.operators.parse import parse_access_logs
from logbeam.operators.quality import failed_constraints, verify
from logbeam.plans.sinks import (
    DEFAULT_MAX_RECORDS,
    append_partitions,
    append_to_table,
    overwrite_partitions,
)
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA, PARTITION_COLUMNS, RAW_FIELDS
from logbeam.session import new_work_dir, use_utc
from logbeam.sources.raw import as_date, day_folders, read_raw_logs, read_raw_range


def parsed_range(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Typed rows of every line in the day folders of ``[start, end)``.

    Unmatched lines stay as blank rows with NULL date and hour.
    """
    use_utc(spark)
    raw = read_raw_range(spark, root, start, end)
    return parse_access_logs(raw, on_malformed="keep").select(*ACCESS_LOG_COLUMNS)


def repack_overwrite(
    spark: SparkSession, root: str, target: str, start, end, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Load ``[start, end)`` into the dataset at ``target``, replacing the hours it holds.

    A missing day folder fails the job before anything is written.
    Returns the parsed rows of the run (lazily; they are not cached).
    """
    rows = parsed_range(spark, root, start, end)
    overwrite_partitions(rows, target, max_records)
    return rows


def repack_append(spark: SparkSession, root: str, table: str, start, end) -> DataFrame:
    """Append ``[start, end)`` to the existing catalog table ``table``.

    Fails if the table does not exist.  Columns are matched to the
    table's own order before the positional insert.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    rows = parsed_range(spark, root, start, end)
    append_to_table(rows, table)
    return rows


def _existing_folders(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """The day folders among ``names`` that exist under ``root``."""
    found = []
    for name in names:
        try:
            spark.read.text(f"{root.rstrip('/')}/{name}")
        except AnalysisException:
            continue
        found.append(name)
    return found


def _folders_holding(spark: SparkSession, target: str, first: dt.date, last: dt.date) -> list[str]:
    """Day folders in which earlier loads met lines of the dates from ``first`` to ``last``."""
    try:
        delivered = spark.read.parquet(f"{target.rstrip('/')}/_delivered")
    except AnalysisException:
        return []
    held = delivered.where(F.col("requestdate").between(F.lit(first), F.lit(last)))
    return [r.log_folder for r in held.select("log_folder").distinct().collect()]


def repack_by_request_date(
    spark: SparkSession,
    root: str,
    target: str,
    start,
    end,
    margin_days: int = 1,
    max_records: int = DEFAULT_MAX_RECORDS,
) -> DataFrame:
    """Load the request dates ``[start, end)`` without losing late lines.

    Unlike :func:`repack_overwrite`, request time and not folder picks the
    rows: only rows whose request date is in the range are written, replacing
    those dates' date-hour partitions.  They come from the day folders of the
    range, from up to ``margin_days`` folders on each side (those that exist),
    and from every other folder in which an earlier load met lines of these
    dates, however late.  Each load notes the dates that its folders hold under
    ``<target>/_delivered``.  Rerunning a range leaves the table unchanged.
    Every folder of the range itself must exist.

    The text is parsed once, into a work folder from which the table, the
    rejects and the report are written.  Lines of the range's own folders
    without a request time go to ``<target>/_rejects``, partitioned by folder
    (folders starting with '_' are not read as table data).  Returns, per
    request date, the timed lines of the range's folders that fall outside the
    range - the dates a caller should load next to include them.
    """
    use_utc(spark)
    owned = day_folders(start, end)
    if not owned:
        return spark.createDataFrame([], "requestdate date, lines bigint")
    first, stop = as_date(start), as_date(end)
    last = first if first == stop else stop - dt.timedelta(days=1)
    near = [first - dt.timedelta(days=i) for i in range(margin_days, 0, -1)]
    near += [last + dt.timedelta(days=i) for i in range(1, margin_days + 1)]
    others = {day.strftime("%y-%m-%d") for day in near} | set(_folders_holding(spark, target, first, last))
    folders = [*owned, *_existing_folders(spark, root, sorted(others - set(owned)))]
    raw = read_raw_logs(spark, [f"{root.rstrip('/')}/{f}" for f in folders], with_source=True)
    staged = new_work_dir(spark, "parsed")
    parse_access_logs(raw, on_malformed="keep", keep=["log_folder", "value"]).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    in_range = F.col("requestdate").between(F.lit(first), F.lit(last))
    held = parsed.where("requestdate is not null").groupBy("log_folder", "requestdate")
    _replace_folders(held.agg(F.count(F.lit(1)).alias("lines")), f"{target.rstrip('/')}/_delivered")
    overwrite_partitions(parsed.where(in_range), target, max_records)
    own_folder = F.col("log_folder").isin(owned)
    untimed = parsed.where(own_folder & F.col("requesttimestamp").isNull()).select("log_folder", "value")
    _replace_folders(untimed, f"{target.rstrip('/')}/_rejects")
    return (
        parsed.where(own_folder & F.col("requestdate").isNotNull() & ~in_range)
        .groupBy("requestdate")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _replace_folders(rows: DataFrame, path: str) -> None:
    """Write rows by day folder, replacing what ``path`` holds of the same folders."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("log_folder").parquet(path)


@dataclass
class RunResult:
    """Outcome of one requested ingest run."""

    run_no: int
    mode: str
    start: str
    end: str
    status: str
    detail: str = ""


def replay_load_runs(
    spark: SparkSession, root: str, target: str, runs: Iterable, max_records: int = DEFAULT_MAX_RECORDS
) -> list[RunResult]:
    """Apply a sequence of overwrite and append runs to the dataset at ``target``.

    ``runs`` holds (run_no, start_date, end_date, mode) records - a small
    list of commands, applied in ``run_no`` order.  Each written row also
    carries the ``run_no`` of the run that wrote it.  A run naming a
    missing folder fails before writing and leaves the table as it was;
    later runs still apply.  A run whose range is empty is recorded as
    ``empty``.  Any failure of a run in Spark is recorded as ``failed``.  Each
    outcome is appended as soon as it is known to ``<target>/_load_runs`` (folders starting with '_' are not table data).
    """
    results = []

    def record(outcome: RunResult) -> None:
        results.append(outcome)
        run_log(spark, [outcome]).write.mode("append").parquet(f"{target}/_load_runs")

    for run in sorted(runs, key=lambda r: r["run_no"]):
        run_no, mode = int(run["run_no"]), str(run["mode"])
        start, end = run["start_date"], run["end_date"]
        if not day_folders(start, end):
            record(RunResult(run_no, mode, str(start), str(end), "empty"))
            continue
        try:
            rows = parsed_range(spark, root, start, end).withColumn("run_no", F.lit(run_no))
            if mode == "overwrite":
                overwrite_partitions(rows, target, max_records, extra=["run_no"])
            elif mode == "append":
                append_partitions(rows, target, max_records, extra=["run_no"])
            else:
                raise ValueError(f"unknown mode {mode}")
            outcome = RunResult(run_no, mode, str(start), str(end), "done")
        except (PySparkException, Py4JJavaError) as err:
            outcome = RunResult(run_no, mode, str(start), str(end), "failed", str(err).split("\n")[0])
        record(outcome)
    return results


def run_log(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    """The outcome of each run as a DataFrame."""
    return spark.createDataFrame(
        [(r.run_no, r.mode, r.start, r.end, r.status, r.detail) for r in results],
        "run_no int, mode string, start_date string, end_date string, status string, detail string",
    )


def merge_new_records(source: DataFrame, target: str, max_records: int = DEFAULT_MAX_RECORDS) -> None:
    """Add to the dataset at ``target`` only the source records it lacks.

    A record's identity is its 24 raw text fields, compared exactly.  Each
    missing identity is added once, however often the source repeats it;
    target rows are never changed or removed, so merging the same source
    again adds nothing.

    Identities are compared through a SHA-256 digest of the fields, so the
    join ships one short key per row.  Equal records have equal request
    dates and hours, so the target is first narrowed to the date-hours that the
    source holds, by a join with those pairs; where they are few enough to be
    broadcast, Spark prunes the target scan to the matching partition folders.  Untimed records are matched
    against the NULL partition alone.
    """
    spark = source.sparkSession
    # Persisted because it feeds both the date-hour set and the rows to add;
    # a lost block is recomputed from the source.
    incoming = (
        source.select(*ACCESS_LOG_COLUMNS)
        .withColumn("_identity", row_digest(RAW_FIELDS))
        .dropDuplicates(["_identity"])
        .persist()
    )
    try:
        existing = spark.read.parquet(target)
    except AnalysisException:
        existing = None
    if existing is not None:
        timed = F.col("requestdate").isNotNull() & F.col("requesthour").isNotNull()
        hours = incoming.where(timed).select(*PARTITION_COLUMNS).distinct()
        # an inner join takes the digests; a semi-join would be moved before them and take all their fields
        stored = existing.select(*PARTITION_COLUMNS, row_digest(RAW_FIELDS).alias("_identity"))
        have = stored.join(hours, PARTITION_COLUMNS)
        names = incoming.select(*PARTITION_COLUMNS, "_identity")
        untimed = existing.where(~timed).select(row_digest(RAW_FIELDS).alias("_identity"))
        held = (
            names.where(timed).join(have, [*PARTITION_COLUMNS, "_identity"], "left_semi")
            .unionByName(names.where(~timed).join(untimed, "_identity", "left_semi"))
            .select("_identity")
        )
        # whole records already lie by identity, so they stay where they are
        additions = incoming.join(held, "_identity", "left_anti")
    else:
        additions = incoming
    append_partitions(additions.drop("_identity"), target, max_records)
    incoming.unpersist()


def _data_files(spark: SparkSession, path: str) -> set[str]:
    """Paths of the dataset's files; none if it doesn't exist yet."""
    try:
        return {unquote(file) for file in spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path).inputFiles()}
    except AnalysisException:
        return set()


def load_and_verify(
    spark: SparkSession,
    root: str,
    target: str,
    start,
    end,
    rules: DataFrame,
    max_records: int = DEFAULT_MAX_RECORDS,
) -> DataFrame:
    """Load ``[start, end)`` with :func:`repack_overwrite`, then check the loaded rows.

    The completeness rules run over the date-hours this load wrote (blank
    rows from unmatched lines included), as stored.  The per-rule results, and the
    failed constraints with messages, are written next to the load under
    ``<target>/_quality/load=<stamp>`` and ``<target>/_quality_failures/
    load=<stamp>``, one new folder per load (folders starting with '_' are
    not read as table data).  Returns this load's per-rule results.
    """
    before = _data_files(spark, target)
    rows = repack_overwrite(spark, root, target, start, end, max_records)
    # the load replaced whole date-hours, so a folder with a new file holds nothing else
    written = {file.rpartition("/")[0] for file in _data_files(spark, target) - before}
    if written:
        rows = spark.read.schema(ACCESS_LOG_SCHEMA).option("basePath", target).parquet(*sorted(written))
    results = verify(rows, rules)
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    where = f"{target.rstrip('/')}/_quality/load={stamp}"
    results.write.mode("errorifexists").parquet(where)
    saved = spark.read.parquet(where)
    failed_constraints(saved).write.mode("errorifexists").parquet(
        f"{target.rstrip('/')}/_quality_failures/load={stamp}"
    )
    return saved
