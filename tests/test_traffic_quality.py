"""Traffic reports and quality checks: hand-written cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import log_rows
from logbeam.operators import quality, traffic


def test_rate_per_day_or_merged(spark):
    logs = log_rows(spark, [{"ts": "2026-10-30 12:00:00"}, {"ts": "2026-10-31 12:00:00"}])
    assert traffic.prefix_request_rate(logs).count() == 2
    merged = traffic.prefix_request_rate(logs, per_day=False).collect()
    assert len(merged) == 1 and merged[0].num_simultaneous_requests == 2
    assert traffic.hot_prefixes(traffic.prefix_request_rate(logs, per_day=False), 1).count() == 1


def test_status_counts_grain(spark):
    logs = log_rows(spark, [{"ts": "2026-10-30 12:00:00"}, {"ts": "2026-10-30 12:01:00"}])
    assert traffic.http_status_counts(logs).count() == 2
    assert traffic.http_status_counts(logs, grain="hour").collect()[0].event_count == 2


def test_lifetimes_compare_times_not_text(spark):
    logs = log_rows(spark, [{"ts": "2026-01-31 10:00:00"}, {"ts": "2026-02-01 09:00:00"}])
    r = traffic.key_lifetimes(logs).collect()[0]
    assert r.first_seen == dt.datetime(2026, 1, 31, 10)
    r = traffic.key_lifetimes(logs, by="requestdatetime").collect()[0]
    assert r.first_seen.startswith("01/Feb")


def test_single_value_variance_is_null(spark):
    logs = log_rows(spark, [{"ts": "2026-10-30 12:00:00", "turnaroundtime": 5, "key": "a/zone/x"}])
    r = traffic.zone_operation_stats(logs).collect()[0]
    assert r.var_turnaroundtime is None and r.min_turnaroundtime == 5 and r.zone == "zone"


def test_agent_counts_ordered_and_exact(spark):
    rows = [
        {"ts": "2026-10-31 01:00:00", "useragent": '"x/1"'},
        {"ts": "2026-10-30 05:00:00", "useragent": '"x/1"'},
        {"ts": "2026-10-30 05:30:00", "useragent": '"x/1"'},
        {"ts": "2026-10-30 05:30:00", "useragent": '"X/1"'},
        {"ts": "2026-11-01 05:30:00", "useragent": '"x/1"'},
    ]
    got = [tuple(r) for r in traffic.agent_hourly_counts(log_rows(spark, rows), '"x/1"', ["2026-10-30", "2026-10-31"]).collect()]
    assert got == [(dt.date(2026, 10, 30), 5, 2), (dt.date(2026, 10, 31), 1, 1)]


def test_clock_minute_forms(spark):
    logs = log_rows(spark, [{"ts": "2026-10-30 12:00:59"}, {"ts": "2026-10-31 12:00:00"}, {"ts": "2026-10-31 12:01:00"}, {}])
    for at in ("12:00", dt.time(12, 0), (12, 0)):
        assert traffic.clock_minute_count(logs, at).collect()[0].request_count == 2


def test_local_hour_spans_two_local_dates(spark):
    logs = log_rows(spark, [{"ts": "2026-10-30 01:00:00"}, {"ts": "2026-10-30 20:00:00"}])
    got = {(r.local_date, r.local_hour) for r in traffic.local_hour_traffic(logs, "2026-10-30", "Australia/Brisbane").collect()}
    assert got == {(dt.date(2026, 10, 30), 11), (dt.date(2026, 10, 31), 6)}


def test_completeness_placeholders(spark):
    logs = log_rows(spark, [{"key": "a"}, {"key": ""}, {"key": "-"}, {"key": None}])
    r = {x.column_name: x for x in quality.completeness(logs, ["key", "bytessent"]).collect()}
    assert r["key"].non_null_share == 0.75 and r["key"].present_share == 0.25
    assert r["bytessent"].non_null_share == 0.0 == r["bytessent"].present_share


def test_completeness_of_empty_table_is_null(spark):
    logs = log_rows(spark, [{}]).where(F.lit(False))
    r = quality.completeness(logs, ["key"]).collect()[0]
    assert r.non_null_share is None and r.present_share is None


RULES = [
    (1, "gate", "Error", "key", []),
    (2, "gate", "Error", " KEY ", ["-"]),
    (3, "soft", "Warning", "useragent", None),
    (4, "soft", "Warning", "no_such_column", []),
    (5, "ok", "Error", "bucket", ["x"]),
    (6, "soft", "Warning", "objectsize", ["0"]),
]


def rules_frame(spark):
    return spark.createDataFrame(
        RULES, "rule_id int, check_name string, check_level string, column_name string, missing_values array<string>"
    )


def test_verify_statuses(spark):
    logs = log_rows(spark, [{"key": "a", "objectsize": 0}, {"key": "-", "objectsize": 5}])
    got = {r.rule_id: r for r in quality.verify(logs, rules_frame(spark)).collect()}
    assert got[1].completeness == 1.0 and got[1].constraint_status == "Success"
    assert got[2].completeness == 0.5 and got[2].constraint_status == "Failure"
    assert got[4].completeness is None and got[4].constraint_status == "Failure"
    assert got[6].completeness == 1.0
    assert {r.check_status for r in got.values() if r.check_name == "gate"} == {"Error"}
    assert {r.check_status for r in got.values() if r.check_name == "soft"} == {"Warning"}
    assert got[5].check_status == "Success"
    assert {r.overall_status for r in got.values()} == {"Error"}
    failed = {r.rule_id: r.message for r in quality.failed_constraints(quality.verify(logs, rules_frame(spark))).collect()}
    assert set(failed) == {2, 4}
    assert "KEY" in failed[2] and "0.5000" in failed[2]


def test_verify_on_empty_table_fails_every_rule(spark):
    logs = log_rows(spark, [{}]).where(F.lit(False))
    got = quality.verify(logs, rules_frame(spark)).collect()
    assert all(r.completeness is None and r.constraint_status == "Failure" for r in got)


def test_sort_requests_orders_untimed_first(spark):
    from logbeam.operators.filters import sort_requests

    rows = [{"ts": f"2026-11-02 0{h}:00:00"} for h in (5, 1, 3, 1)] + [{}, {}]
    times = [r.requesttimestamp for r in sort_requests(log_rows(spark, rows).repartition(3)).collect()]
    assert times[:2] == [None, None]
    assert times[2:] == sorted(times[2:])


def test_published_rate_view_equals_the_report(spark, tmp_path):
    from logbeam.plans import sinks

    logs = log_rows(
        spark,
        [{"ts": "2026-10-30 12:00:00", "bytessent": 5}, {"ts": "2026-10-30 12:00:00"}, {"key": "x"}, {"ts": "2026-10-31 12:00:00", "key": "a/b/c"}],
    )
    path = str(tmp_path / "logs")
    logs.write.parquet(path)
    spark.sql("DROP TABLE IF EXISTS rate_view_source")
    spark.sql(f"CREATE TABLE rate_view_source USING parquet LOCATION '{path}'")
    view = sinks.publish_view(
        spark, "rate_view", traffic.PREFIX_REQUEST_RATE_VIEW_SQL.format(table="rate_view_source")
    )
    assert not spark.catalog.getTable("rate_view").isTemporary
    want = traffic.prefix_request_rate(spark.read.parquet(path))
    assert view.columns == want.columns
    as_set = lambda df: sorted(tuple(str(v) for v in r) for r in df.collect())
    assert as_set(view) == as_set(want)
