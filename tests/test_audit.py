"""Load audits: late lines per folder, missing hours, partition volume, repeats."""

from __future__ import annotations

import datetime as dt

from builders import log_rows
from logbeam.operators import audit
from test_sinks_jobs import line


def test_late_line_audit_counts(spark):
    rows = [
        ("26-11-03", line(dt.datetime(2026, 11, 3, 1))),
        ("26-11-03", line(dt.datetime(2026, 11, 2, 23, 50))),
        ("26-11-03", line(dt.datetime(2026, 11, 4, 0, 1))),
        ("26-11-03", line(dt.datetime(2026, 11, 3, 1)).replace("03/Nov/2026", "31/Nov/2026")),
        ("26-11-03", "junk"),
        ("not-a-day", line(dt.datetime(2026, 11, 3, 1))),
    ]
    raw = spark.createDataFrame(rows, "log_folder string, value string")
    got = {r.log_folder: r for r in audit.late_line_audit(raw).collect()}
    r = got["26-11-03"]
    assert (r.folder_date, r.lines, r.matched, r.no_time, r.earlier, r.later) == (
        dt.date(2026, 11, 3), 5, 4, 1, 1, 1
    )
    r = got["not-a-day"]
    assert r.folder_date is None and r.matched == 1 and r.earlier == 0 and r.later == 0


def test_missing_hours_and_volume(spark):
    logs = log_rows(spark, [{"ts": "2026-11-02 01:10:00", "bytessent": 3}, {"ts": "2026-11-02 04:00:00"}, {}])
    gaps = sorted(r.hour_start for r in audit.missing_hours(logs).collect())
    assert gaps == [dt.datetime(2026, 11, 2, 2), dt.datetime(2026, 11, 2, 3)]
    vol = {(r.requestdate, r.requesthour): r for r in audit.partition_volume(logs).collect()}
    assert vol[(None, None)].rows == 1 and vol[(dt.date(2026, 11, 2), 1)].bytes_sent == 3
    assert vol[(dt.date(2026, 11, 2), 4)].bytes_sent is None
    assert audit.missing_hours(logs.where("requesttimestamp IS NULL")).count() == 0


def test_duplicate_deliveries(spark):
    one = {"ts": "2026-11-02 01:10:00", "requestid": "A"}
    logs = log_rows(spark, [one, one, one, {"ts": "2026-11-02 02:00:00"}, {}, {}])
    got = {r.requestdate: r for r in audit.duplicate_deliveries(logs).collect()}
    r = got[dt.date(2026, 11, 2)]
    assert (r.rows, r.distinct_rows, r.extra_copies, r.repeated_records) == (4, 2, 2, 1)
    r = got[None]
    assert (r.rows, r.distinct_rows, r.extra_copies, r.repeated_records) == (2, 1, 1, 1)


def test_delivery_file_health(spark):
    rows = [
        ("26-11-03", "2026-11-03-01-10-00-AAAA", line(dt.datetime(2026, 11, 3, 1, 0))),
        ("26-11-03", "2026-11-03-01-10-00-AAAA", line(dt.datetime(2026, 11, 3, 1, 5))),
        ("26-11-03", "2026-11-03-01-10-00-AAAA", "junk"),
        ("26-11-03", "odd-name", "junk"),
    ]
    raw = spark.createDataFrame(rows, "log_folder string, log_file string, value string")
    got = {r.log_file: r for r in audit.delivery_file_health(raw).collect()}
    r = got["2026-11-03-01-10-00-AAAA"]
    assert (r.lines, r.valid_lines, r.delay_seconds) == (3, 2, 300)
    assert r.first_request == dt.datetime(2026, 11, 3, 1, 0) and r.valid_share == 2 / 3
    r = got["odd-name"]
    assert r.delivered_at is None and r.delay_seconds is None and r.valid_lines == 0
