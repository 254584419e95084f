"""Archiving of old dates and take-over of tables in the earlier layout."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from builders import log_rows, shuffled

from logbeam.plans import archive, sinks
from logbeam.plans.adopt import LEGACY_SCHEMA, adopt_legacy_table
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA, PARTITION_COLUMNS

#: Made-up rows: repeats, an archived date of two hours, the cutoff date itself, and rows without a time.
ROWS = [{"ts": f"2026-11-{d}"} for d in ("01 10:00:00", "01 10:00:00", "01 23:59:59", "02 00:00:00", "03 05:00:00")] + [{}, {}]
LATE = [{"ts": "2026-11-01 10:00:00"}, {"ts": "2026-10-31 01:00:00"}, {"ts": "2026-11-03 05:00:00"}]


def counted(rows) -> Counter:
    return Counter(map(tuple, rows.select(*ACCESS_LOG_COLUMNS).collect()))


@pytest.fixture()
def table(spark, tmp_path):
    name, path = f"logs_{uuid.uuid4().hex[:8]}", str(tmp_path / "logs")
    sinks.append_partitions(log_rows(spark, ROWS), path)
    sinks.register_log_table(spark, name, path)
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_old_dates_move_with_late_records(spark, table, tmp_path):
    kept, logs = str(tmp_path / "archive"), tmp_path / "logs"
    newer = {str(f) for f in logs.rglob("*.parquet") if "2026-11-01" not in str(f)}
    assert len(archive.archive_old_dates(spark, table, kept, "2026-11-02")) == 1
    assert {str(f) for f in logs.rglob("*.parquet")} == newer
    assert archive.read_archive(spark, kept).count() == 3
    sinks.append_to_table(log_rows(spark, LATE), table)
    assert len(archive.archive_old_dates(spark, table, kept, "2026-11-02")) == 2
    assert archive.archive_old_dates(spark, table, kept, "2026-11-02") == []
    archived = archive.read_archive(spark, kept)
    assert counted(archived) + counted(spark.table(table)) == counted(log_rows(spark, ROWS + LATE))
    assert counted(archived) == counted(log_rows(spark, ROWS[:3] + LATE[:2]))
    assert archived.where("make_date(requestyear, requestmonth, requestday) != requestdate").count() == 0


def test_rows_are_moved_once(spark, table, tmp_path):
    texts = [random.Random(n).randbytes(1000).hex() for n in range(1000)]
    sinks.append_to_table(log_rows(spark, [{"ts": "2026-11-01 10:00:00", "request": text} for text in texts]), table)
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for an archive that is too large to be sent to all tasks
    try:
        _, size = shuffled(spark, lambda: archive.archive_old_dates(spark, table, str(tmp_path / "archive"), "2026-11-02"))
    finally:
        spark.conf.set(key, previous)
    assert archive.read_archive(spark, str(tmp_path / "archive")).count() == 1003
    assert size < 1.5 * sum(map(len, texts))


@pytest.mark.parametrize("emptied", [0, 1])
def test_a_stopped_move_can_be_repeated(spark, table, tmp_path, monkeypatch, emptied):
    kept, empty = str(tmp_path / "archive"), archive._empty_dates
    sinks.append_to_table(log_rows(spark, LATE), table)

    def stop(spark, table, dates):
        empty(spark, table, dates[:emptied])
        raise InterruptedError

    monkeypatch.setattr(archive, "_empty_dates", stop)
    with pytest.raises(InterruptedError):
        archive.archive_old_dates(spark, table, kept, "2026-11-02")
    monkeypatch.undo()
    sinks.append_to_table(log_rows(spark, LATE[:1]), table)
    archive.archive_old_dates(spark, table, kept, "2026-11-02")
    assert counted(archive.read_archive(spark, kept)) == counted(log_rows(spark, ROWS[:3] + LATE[:2] + LATE[:1]))
    assert spark.table(table).where("requestdate < '2026-11-02'").count() == 0


def test_legacy_table_is_adopted_whole(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    rows = log_rows(spark, [*ROWS, {"ts": "2026-11-01 20:00:00", "bytessent": 2**31 - 1, "totaltime": 0}]).union(
        spark.createDataFrame([(None,) * len(ACCESS_LOG_COLUMNS)], ACCESS_LOG_SCHEMA)
    )
    legacy = rows.selectExpr(
        *[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in LEGACY_SCHEMA if f.name not in PARTITION_COLUMNS],
        "cast(to_date(requesttimestamp + interval 10 hours) as string) requestdate",
        "date_format(requesttimestamp + interval 10 hours, 'HH') requesthour",
    )
    legacy.write.partitionBy(*PARTITION_COLUMNS).parquet(old)
    before = {f: f.stat().st_mtime_ns for f in Path(old).rglob("*")}
    for _ in range(2):
        adopt_legacy_table(spark, old, new)
        adopted = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(new)
        assert counted(adopted) == counted(rows)
    assert {f: f.stat().st_mtime_ns for f in Path(old).rglob("*")} == before
    with pytest.raises(ValueError):
        adopt_legacy_table(spark, old, old + "/")
