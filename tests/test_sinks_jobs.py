"""Sinks, registration and the ingest jobs, over small folders the tests write."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from builders import log_rows
from logbeam.operators.parse import parse_access_logs
from logbeam.plans import ingest, sinks
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_DDL, PARTITION_COLUMNS
from logbeam.sources.raw import day_folders, read_raw_range


def line(when: dt.datetime, key: str = "a/b/f.csv", rid: str = "R1") -> str:
    # A made-up access-log line.
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return (
        f"owner bucket-a [{stamp}] 192.0.2.1 user/1 {rid} REST.GET.OBJECT {key} "
        f'"GET /{key} HTTP/1.1" 200 - 10 20 3 2 "-" "sdk/1.0" - host SigV4 - AuthHeader e.example.com TLSv1.2'
    )


def write_day(root, folder: str, lines: list[str], name: str = "part-0"):
    os.makedirs(root / folder, exist_ok=True)
    (root / folder / name).write_text("\n".join(lines) + "\n")


@pytest.fixture()
def raw_root(tmp_path):
    root = tmp_path / "raw"
    d1 = [line(dt.datetime(2026, 11, 2, h, 10), rid=f"A{h}") for h in (1, 2, 23)]
    d2 = [line(dt.datetime(2026, 11, 3, 4, 0), rid="B1"), line(dt.datetime(2026, 11, 2, 23, 59), rid="LATE"), "junk line"]
    write_day(root, "26-11-02", d1)
    write_day(root, "26-11-03", d2)
    return root


def multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_day_folders_ranges():
    assert day_folders("2026-11-02", "2026-11-02") == ["26-11-02"]
    assert day_folders("2026-11-02", "2026-11-03") == ["26-11-02"]
    assert day_folders("2026-11-02", "2026-11-04") == ["26-11-02", "26-11-03"]
    assert day_folders("2026-11-03", "2026-11-02") == []


def test_reversed_range_reads_nothing(spark, raw_root):
    assert read_raw_range(spark, str(raw_root), "2026-11-03", "2026-11-02").count() == 0


def test_overwrite_rerun_is_unchanged_and_keeps_blank_rows(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-02", "2026-11-04")
    first = multiset(spark.read.parquet(target))
    ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-02", "2026-11-04")
    assert multiset(spark.read.parquet(target)) == first
    back = spark.read.parquet(target)
    assert back.count() == 6
    assert back.where(F.col("requestdate").isNull()).count() == 1
    assert back.where(F.col("requestid") == "LATE").first().requesthour == 23


def test_day_by_day_overwrite_replaces_the_late_hour(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-02", "2026-11-02")
    ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-03", "2026-11-03")
    ids = {r.requestid for r in spark.read.parquet(target).collect()}
    # Hours 1 and 2 of the first day are untouched; its hour 23 now holds only the late line.
    assert {"A1", "A2", "LATE", "B1"} <= ids and "A23" not in ids


def test_missing_folder_fails_before_writing(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-02", "2026-11-02")
    before = multiset(spark.read.parquet(target))
    with pytest.raises(AnalysisException):
        ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-01", "2026-11-03")
    assert multiset(spark.read.parquet(target)) == before


def test_row_cap_per_file(spark, tmp_path):
    root = tmp_path / "raw"
    write_day(root, "26-11-02", [line(dt.datetime(2026, 11, 2, 5, m)) for m in range(5)])
    target = tmp_path / "t"
    ingest.repack_overwrite(spark, str(root), str(target), "2026-11-02", "2026-11-02", max_records=2)
    files = [p for p in target.rglob("*.parquet")]
    assert len(files) >= 3
    for f in files:
        assert spark.read.parquet(str(f)).count() <= 2


def test_append_binds_by_name_then_position(spark, raw_root, tmp_path):
    name = "appended_logs"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ACCESS_LOG_DDL}) USING parquet PARTITIONED BY (requestdate, requesthour) "
        f"LOCATION '{tmp_path / 'appended'}'"
    )
    with pytest.raises(ValueError):
        ingest.repack_append(spark, str(raw_root), "no_such_table", "2026-11-02", "2026-11-03")
    ingest.repack_append(spark, str(raw_root), name, "2026-11-02", "2026-11-03")
    ingest.repack_append(spark, str(raw_root), name, "2026-11-02", "2026-11-03")
    assert spark.table(name).count() == 6
    shuffled = log_rows(spark, [{"ts": "2026-11-05 01:00:00", "key": "k/x", "remoteip": "ip"}])
    sinks.append_to_table(shuffled.select(*reversed(shuffled.columns)), name)
    r = spark.table(name).where(F.col("key") == "k/x").first()
    assert r.remoteip == "ip" and r.requesthour == 1


def test_replay_runs(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    runs = [
        {"run_no": 2, "start_date": "2026-11-03", "end_date": "2026-11-03", "mode": "overwrite"},
        {"run_no": 1, "start_date": "2026-11-02", "end_date": "2026-11-02", "mode": "overwrite"},
        {"run_no": 3, "start_date": "2026-11-01", "end_date": "2026-11-03", "mode": "overwrite"},
        {"run_no": 4, "start_date": "2026-11-04", "end_date": "2026-11-02", "mode": "overwrite"},
        {"run_no": 5, "start_date": "2026-11-03", "end_date": "2026-11-03", "mode": "append"},
    ]
    results = ingest.replay_load_runs(spark, str(raw_root), target, runs)
    assert [(r.run_no, r.status) for r in results] == [
        (1, "done"), (2, "done"), (3, "failed"), (4, "empty"), (5, "done")
    ]
    got = sorted((r.requestid, r.run_no) for r in spark.read.parquet(target).collect())
    assert got == sorted([
        ("A1", 1), ("A2", 1), ("LATE", 2), ("B1", 2), ("", 2), ("LATE", 5), ("B1", 5), ("", 5)
    ])


def test_merge_adds_each_missing_record_once(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    ingest.repack_overwrite(spark, str(raw_root), target, "2026-11-02", "2026-11-02")
    raw = read_raw_range(spark, str(raw_root), "2026-11-02", "2026-11-04")
    source = parse_access_logs(raw.unionByName(raw), on_malformed="drop")
    ingest.merge_new_records(source, target)
    after_first = multiset(spark.read.parquet(target))
    assert len(after_first) == 5
    ingest.merge_new_records(source, target)
    assert multiset(spark.read.parquet(target)) == after_first


def test_compaction_sorts_files_and_refuses_existing_dest(spark, tmp_path):
    rows = [{"ts": dt.datetime(2026, 11, d, h, m), "requestid": f"{d}-{h}-{m}"} for d in (2, 3) for h in (7, 1, 4) for m in (30, 5)]
    rows.append({})
    src = str(tmp_path / "src")
    log_rows(spark, rows).repartition(12).write.partitionBy(*PARTITION_COLUMNS).parquet(src)
    source = spark.read.parquet(src).select(*ACCESS_LOG_COLUMNS)
    dest = tmp_path / "compact"
    sinks.compact_logs(source, str(dest))
    out = spark.read.parquet(str(dest))
    assert out.count() == len(rows)
    files = list(dest.rglob("*.parquet"))
    assert len(files) < len(list((tmp_path / "src").rglob("*.parquet")))
    for f in files:
        times = [r.requesttimestamp for r in spark.read.parquet(str(f)).collect()]
        assert times == sorted(times, key=lambda t: (t is not None, t))
    assert out.where(F.col("requestyear").isNull()).count() == 1
    with pytest.raises(AnalysisException):
        sinks.compact_logs(source, str(dest))


def test_write_subset_replaces(spark, tmp_path):
    logs = log_rows(spark, [{"requestid": str(i)} for i in range(7)])
    dest = str(tmp_path / "subset")
    sinks.write_subset(logs, dest, 5)
    sinks.write_subset(logs, dest, 5)
    assert spark.read.parquet(dest).count() == 5


def test_register_tables_and_statistics(spark, tmp_path):
    rows = [{"ts": "2026-11-02 01:00:00", "key": "ä/ß/çççççççç"}, {"ts": "2026-11-02 02:00:00", "bytessent": 5}, {}]
    path = str(tmp_path / "logs")
    log_rows(spark, rows).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    for table in ("reg_a", "reg_b"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    sinks.register_log_table(spark, "reg_a", path)
    sinks.register_log_table(spark, "reg_a", path)
    assert spark.table("reg_a").count() == 3
    assert spark.table("reg_a").where(F.col("requestdate").isNull()).count() == 1
    sinks.register_from_parquet(spark, "reg_b", path)
    assert dict(spark.table("reg_b").dtypes)["requestdate"] == "date"
    assert spark.table("reg_b").count() == 3
    stats = {r.column_name: r for r in sinks.table_statistics(spark, "reg_a").collect()}
    assert len(stats) == 30
    assert stats["key"].row_count == 3 and stats["key"].max_len == len("ä/ß/çççççççç")
    assert stats["bytessent"].null_count == 2 and stats["bytessent"].max_len is None
    assert stats["requesttimestamp"].null_count == 1


def test_load_and_verify_writes_results_next_to_load(spark, raw_root, tmp_path):
    rules = spark.createDataFrame(
        [(1, "gate", "Error", "requesttimestamp", None)],
        "rule_id int, check_name string, check_level string, column_name string, missing_values array<string>",
    )
    target = str(tmp_path / "t")
    out = ingest.load_and_verify(spark, str(raw_root), target, "2026-11-02", "2026-11-04", rules).collect()
    assert out[0].completeness == pytest.approx(5 / 6) and out[0].overall_status == "Error"
    assert spark.read.parquet(f"{target}/_quality_failures").count() == 1
    assert spark.read.parquet(target).count() == 6


def test_command_line_jobs(spark, raw_root, tmp_path):
    from logbeam.plans import cli

    target = str(tmp_path / "cli")
    assert cli.main(["overwrite", str(raw_root), target, "2026-11-02", "2026-11-03"]) == 0
    assert spark.read.parquet(target).count() == 3
    dest = str(tmp_path / "cli-compact")
    assert cli.main(["compact", target, dest, "--max-files", "2"]) == 0
    assert spark.read.parquet(dest).count() == 2


def test_loading_by_request_date_keeps_late_lines(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    spill = ingest.repack_by_request_date(spark, str(raw_root), target, "2026-11-03", "2026-11-03")
    assert [(r.requestdate, r.lines) for r in spill.collect()] == [(dt.date(2026, 11, 2), 1)]
    spill = ingest.repack_by_request_date(spark, str(raw_root), target, "2026-11-02", "2026-11-02")
    assert spill.collect() == []
    ids = sorted(r.requestid for r in spark.read.parquet(target).collect())
    # The late line of the 2nd filed on the 3rd sits beside its hour's other line.
    assert ids == ["A1", "A2", "A23", "B1", "LATE"]
    rejects = spark.read.parquet(f"{target}/_rejects").collect()
    assert [(r.log_folder, r.value) for r in rejects] == [("26-11-03", "junk line")]
    before = sorted(tuple(str(v) for v in r) for r in spark.read.parquet(target).collect())
    ingest.repack_by_request_date(spark, str(raw_root), target, "2026-11-02", "2026-11-02")
    after = sorted(tuple(str(v) for v in r) for r in spark.read.parquet(target).collect())
    assert after == before


def test_loading_by_request_date_reports_spillover(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    spill = ingest.repack_by_request_date(spark, str(raw_root), target, "2026-11-03", "2026-11-03", margin_days=0)
    assert [(r.requestdate, r.lines) for r in spill.collect()] == [(dt.date(2026, 11, 2), 1)]
    with pytest.raises(AnalysisException):
        ingest.repack_by_request_date(spark, str(raw_root), target, "2026-11-04", "2026-11-04")


def test_command_line_loads_request_dates(spark, raw_root, tmp_path, capsys):
    from logbeam.plans import cli

    target = str(tmp_path / "cli-dates")
    assert cli.main(["overwrite-dates", str(raw_root), target, "2026-11-03", "2026-11-04"]) == 0
    assert "2026-11-02: 1 lines" in capsys.readouterr().out
    assert [r.requestid for r in spark.read.parquet(target).collect()] == ["B1"]
