"""Hour-by-hour comparison, repair of damaged hours, and promotion of stream output."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from builders import log_rows

from logbeam.operators.audit import compare_hours
from logbeam.plans import sinks
from logbeam.plans.repair import repair_damaged_hours
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA

TEN, ELEVEN, TWELVE = (f"2026-11-02 {h}:00:00" for h in (10, 11, 12))
#: Made up: a sound hour, one that lost and doubled records, untimed rows, and an hour never loaded.
DELIVERED = [{"ts": TEN}, {"ts": TEN}, {"ts": ELEVEN, "key": "a"}, {"ts": ELEVEN, "key": "b", "bytessent": 3}, {}, {}, {"ts": TWELVE}]
STORED = [{"ts": TEN}, {"ts": TEN}, {"ts": ELEVEN, "key": "a"}, {"ts": ELEVEN, "key": "a"}, {"ts": ELEVEN, "key": "b"}, {}]


def contents(spark, path) -> Counter:
    return Counter(map(tuple, spark.read.schema(ACCESS_LOG_SCHEMA).parquet(str(path)).select(*ACCESS_LOG_COLUMNS).collect()))


def files(path: Path) -> dict[str, set[str]]:
    return {str(f.relative_to(path)): {p.name for p in f.glob("*.parquet")} for f in path.rglob("requesthour=*")}


def test_compare_hours_counts_copies(spark):
    found = compare_hours(log_rows(spark, DELIVERED), log_rows(spark, STORED)).collect()
    by_hour = {r.requesthour: tuple(r)[2:] for r in found}
    assert by_hour == {10: (2, 2, 0, 0), 11: (2, 3, 1, 2), 12: (1, 0, 1, 0), None: (2, 1, 1, 0)}
    assert all(d - m == s - p for d, s, m, p in by_hour.values())


def test_repair_rewrites_damaged_hours_only(spark, tmp_path):
    target, delivered = tmp_path / "logs", log_rows(spark, DELIVERED)
    sinks.append_partitions(log_rows(spark, STORED), str(target))
    before = files(target)
    repaired = repair_damaged_hours(spark, delivered, str(target))
    assert {r.requesthour for r in repaired.collect()} == {11, None}
    after = files(target)
    assert {hour for hour in after if after[hour] != before[hour]} == {
        "requestdate=2026-11-02/requesthour=11",
        "requestdate=__HIVE_DEFAULT_PARTITION__/requesthour=__HIVE_DEFAULT_PARTITION__",
    }
    assert contents(spark, target) == Counter(map(tuple, delivered.where("requesthour is null or requesthour < 12").collect()))
    assert repair_damaged_hours(spark, delivered, str(target)).count() == 0
    assert files(target) == after


def test_repair_empties_hours_without_deliveries(spark, tmp_path):
    target = str(tmp_path / "logs")
    sinks.append_partitions(log_rows(spark, [{"ts": TEN}, {"ts": ELEVEN}, {}]), target)
    delivered = log_rows(spark, [{"ts": TEN}])
    assert repair_damaged_hours(spark, delivered, target).count() == 2
    assert contents(spark, target) == Counter(map(tuple, delivered.collect()))
    assert repair_damaged_hours(spark, delivered, target).count() == 0


#: A complete line made up for these tests.
LINE = (
    "owner bucket-a [02/Nov/2026:10:00:00 +0000] 192.0.2.1 user/1 R1 REST.GET.OBJECT a/b/f.csv "
    '"GET /a/b/f.csv HTTP/1.1" 200 - 10 10 5 4 "-" "sdk/1.0" - host= SigV4 - AuthHeader e.example.com TLSv1.2'
)
