"""Readers, catalog helpers and small operators."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import log_rows
from logbeam.operators import filters, keys
from logbeam.operators.parse import cast_metrics, with_event_time
from logbeam.plans import sinks
from logbeam.schema import ACCESS_LOG_COLUMNS, PARTITION_COLUMNS
from logbeam.sources import raw as raw_source
from logbeam.sources import tables


def test_raw_lines_carry_folder_and_file(spark, tmp_path):
    folder = tmp_path / "26-11-02"
    folder.mkdir()
    (folder / "2026-11-02-01-00-00-ABC").write_text("one\ntwo\r\n\nlast")
    df = raw_source.read_raw_logs(spark, str(folder), with_source=True)
    got = sorted((r.log_folder, r.log_file, r.value) for r in df.collect())
    assert got == sorted(
        ("26-11-02", "2026-11-02-01-00-00-ABC", v) for v in ["one", "two", "", "last"]
    )


def test_file_subset_keeps_partitions_and_path_order(spark, tmp_path):
    rows = [{"ts": f"2026-11-02 0{h}:00:00"} for h in range(4)]
    root = str(tmp_path / "logs")
    log_rows(spark, rows).write.partitionBy(*PARTITION_COLUMNS).parquet(root)
    subset = tables.read_file_subset(spark, root, max_files=2)
    assert sorted(r.requesthour for r in subset.collect()) == [0, 1]
    assert tables.read_file_subset(spark, root).count() == 4
    dest = str(tmp_path / "compact")
    sinks.compact_dataset(spark, root, dest, max_files=3)
    assert spark.read.parquet(dest).count() == 3


def test_catalog_helpers(spark, tmp_path):
    logs = log_rows(spark, [{"ts": "2026-11-02 01:00:00", "key": "a/b"}, {"key": "c"}])
    saved = sinks.materialize(logs, "helper_saved", path=str(tmp_path / "saved"), partition_by=["requestdate"])
    assert saved.count() == 2
    assert tables.read_log_table(spark, "helper_saved", ["key"]).columns == ["key"]
    view = sinks.publish_view(spark, "helper_view", "SELECT key FROM helper_saved WHERE requestdate IS NOT NULL")
    assert [r.key for r in view.collect()] == ["a/b"]
    out = tables.query_logs(spark, "WITH k AS (SELECT key FROM logs) SELECT count(*) AS n FROM k", logs=logs)
    assert out.first().n == 2
    assert tables.read_logs(spark, str(tmp_path / "saved")).count() == 2
    one = next(p for p in os.listdir(tmp_path / "saved") if p.startswith("requestdate=2026"))
    assert "requestdate" in tables.read_logs(spark, str(tmp_path / "saved" / one), base_path=str(tmp_path / "saved")).columns


def test_filters(spark):
    logs = log_rows(
        spark,
        [
            {"ts": "2026-10-30 01:00:00", "operation": "REST.GET.OBJECT"},
            {"ts": "2026-10-31 01:00:00", "operation": "REST.PUT.OBJECT"},
            {"ts": "2026-11-01 01:00:00", "operation": None},
        ],
    )
    assert filters.on_dates(logs, ["2026-10-30", dt.date(2026, 10, 31)]).count() == 2
    assert filters.filter_requests(logs, include={"operation": ["REST.GET.OBJECT"]}).count() == 1
    assert filters.filter_requests(logs, exclude={"operation": ["REST.GET.OBJECT"]}).count() == 1
    assert filters.preview(logs, 2, order_by=["requesttimestamp"]).count() == 2


def test_event_time_and_metric_casts(spark):
    df = spark.createDataFrame(
        [("02/Nov/2026:23:30:00 -0100", "12", "-"), ("bad", "x", "3000000000")],
        "requestdatetime string, bytessent string, objectsize string",
    )
    rows = with_event_time(cast_metrics(df)).collect()
    assert (rows[0].requestdate, rows[0].requesthour, rows[0].bytessent, rows[0].objectsize) == (
        dt.date(2026, 11, 3), 0, 12, None
    )
    assert rows[1].requesttimestamp is None and rows[1].objectsize == 3_000_000_000


def test_key_levels_missing_as_empty(spark):
    logs = log_rows(spark, [{"key": "a/b"}])
    r = keys.key_levels(logs, names=("s", "z", "d"), missing="").first()
    assert (r.s, r.z, r.d) == ("a", "b", "")
    r = keys.key_depth(logs).first()
    assert r.key_split == ["a", "b"] and r.depth == 2
    assert set(ACCESS_LOG_COLUMNS) <= set(keys.key_prefix(logs).columns)
    assert keys.key_prefix(logs).where(F.col("stop_pos") == 2).count() == 1


def test_file_bytes_and_sized_compaction(spark, tmp_path):
    rows = [{"ts": f"2026-11-0{d} 0{h}:00:00"} for d in (2, 3) for h in range(3)]
    root = str(tmp_path / "logs")
    log_rows(spark, rows).write.partitionBy(*PARTITION_COLUMNS).parquet(root)
    sizes = [p.stat().st_size for p in (tmp_path / "logs").rglob("*.parquet")]
    assert tables.file_bytes(spark, root) == sum(sizes)
    assert tables.file_bytes(spark, root, max_files=2) > 0
    dest = tmp_path / "compact"
    sinks.compact_dataset(spark, root, str(dest), target_file_bytes=sum(sizes) // 2)
    out = spark.read.parquet(str(dest))
    assert out.count() == 6
    assert len(list(dest.rglob("*.parquet"))) <= 4


def test_a_compaction_task_sorts_what_fits_its_memory(spark, tmp_path, monkeypatch):
    root, ranges = str(tmp_path / "logs"), []
    log_rows(spark, [{"ts": "2026-11-02 10:00:00"}]).write.partitionBy(*PARTITION_COLUMNS).parquet(root)
    monkeypatch.setattr(tables, "file_bytes", lambda *_: 2**30)
    monkeypatch.setattr(sinks, "compact_logs", lambda logs, dest, max_records, partitions: ranges.append(partitions))
    sinks.compact_dataset(spark, root, str(tmp_path / "compact"))
    assert ranges[0] >= 16
