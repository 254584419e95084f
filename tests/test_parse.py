"""The line parser: grammar cases, malformed-line modes, a whole-table check and the plan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from line_grammar import is_valid, tokens
from logbeam.operators.parse import parse_access_logs, split_request, with_calendar_parts
from logbeam.schema import ACCESS_LOG_COLUMNS, RAW_FIELDS

# A made-up but well-formed access-log line used as the base of every case.
SAMPLE = (
    "79a59df900b949e55d96a1e698fbaced bucket-a [06/Feb/2024:00:00:38 +0000] 192.0.2.3 "
    "user/79a5 3E57427F3EXAMPLE REST.GET.OBJECT lake/raw/db1/t/part-1.parquet "
    '"GET /lake/raw/db1/t/part-1.parquet HTTP/1.1" 200 - 113 3000000000 7 6 "-" '
    '"sdk-java/1.11 Linux/5.4 (x86_64)" - s9lzHYrFp76ZVxRcpX9+5cjAnEH2ROuNkd2BHfIa6UkFVdtjf5mKR3/eTPFvsiP/XV/VLi31234= '
    "SigV4 ECDHE-RSA-AES128-GCM-SHA256 AuthHeader bucket-a.s3.example.com TLSv1.2"
)


def with_field(position: int, value: str) -> str:
    parts = tokens(SAMPLE)
    parts[position - 1] = value
    return " ".join(parts)


def parse(spark, lines, mode="keep"):
    raw = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no int, value string")
    return {r.line_no: r for r in parse_access_logs(raw, mode, keep=["line_no"]).collect()}


def test_sample_fields(spark):
    row = parse(spark, [SAMPLE])[0]
    assert not row.malformed
    assert row.requestdatetime == "06/Feb/2024:00:00:38 +0000"
    assert row.requesturi_operation == '"GET'
    assert row.requesturi_httpprotoversion == 'HTTP/1.1"'
    assert row.objectsize == 3_000_000_000
    assert row.requesttimestamp == dt.datetime(2024, 2, 6, 0, 0, 38)
    assert row.requestdate == dt.date(2024, 2, 6) and row.requesthour == 0
    assert row.useragent == '"sdk-java/1.11 Linux/5.4 (x86_64)"'


def test_grammar_cases(spark):
    cases = {
        "dash_request": with_field(9, "-"),
        "dash_metric": with_field(12, "-"),
        "offset": with_field(3, "[01/Feb/2024:01:00:00 +1000]"),
        "impossible_day": with_field(3, "[31/Feb/2024:01:00:00 +0000]"),
        "extra_fields": SAMPLE + " extra1 extra2",
        "empty_errorcode": with_field(11, ""),
        "spaced_referrer": with_field(16, '"a b"'),
        "inner_quote_agent": with_field(17, '"a"b c"'),
        "crlf": SAMPLE + "\r",
    }
    rows = parse(spark, list(cases.values()))
    got = dict(zip(cases, (rows[i] for i in range(len(cases)))))
    assert all(not r.malformed for r in got.values())
    r = got["dash_request"]
    assert (r.requesturi_operation, r.requesturi_key, r.requesturi_httpprotoversion) == ("-", None, None)
    assert got["dash_metric"].bytessent is None
    r = got["offset"]
    assert r.requestdate == dt.date(2024, 1, 31) and r.requesthour == 15
    r = got["impossible_day"]
    assert r.requestdatetime == "31/Feb/2024:01:00:00 +0000"
    assert r.requesttimestamp is None and r.requestdate is None and r.requesthour is None
    assert got["extra_fields"].tlsversion == "TLSv1.2"
    r = got["empty_errorcode"]
    assert r.errorcode == "" and r.bytessent == 113 and r.tlsversion == "TLSv1.2"
    r = got["spaced_referrer"]
    assert r.referrer == '"a b"' and r.useragent.startswith('"sdk-java')
    r = got["inner_quote_agent"]
    assert r.useragent == '"a"b c"' and r.versionid == "-"
    assert got["crlf"].tlsversion == "TLSv1.2"


BAD_LINES = [
    " ".join(tokens(SAMPLE)[:18]),
    "<html><body>503 Service Unavailable</body></html>",
    "",
    " " + SAMPLE,
    SAMPLE[:40],
]


def test_malformed_keep_blank_rows(spark):
    rows = parse(spark, BAD_LINES)
    for r in rows.values():
        assert r.malformed
        for name in RAW_FIELDS:
            value = getattr(r, name)
            assert value is None if name in ("bytessent", "objectsize", "totaltime", "turnaroundtime") else value == ""
        assert r.requesturi_operation == ""
        assert r.requesturi_key is None and r.requesttimestamp is None and r.requesthour is None


def test_malformed_drop_and_flag(spark):
    lines = [SAMPLE, *BAD_LINES]
    assert sorted(parse(spark, lines, "drop")) == [0]
    flagged = parse(spark, lines, "flag")
    assert flagged[0]._corrupt_record is None
    assert [flagged[i]._corrupt_record for i in range(1, len(lines))] == BAD_LINES


def test_unknown_mode_rejected(spark):
    raw = spark.createDataFrame([("x",)], "value string")
    with pytest.raises(ValueError):
        parse_access_logs(raw, "ignore")


def test_whole_table_matches_plain_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_log_lines.parquet")
    parsed = parse_access_logs(raw, keep=["log_file", "line_no", "value"]).collect()
    assert len(parsed) == raw.count()
    for r in parsed:
        tk = tokens(r.value)
        valid = is_valid(tk)
        assert valid == (not r.malformed), r.value
        if valid:
            assert [r.bucketowner, r.key, r.request, r.errorcode, r.useragent, r.tlsversion] == [
                tk[0], tk[7], tk[8], tk[10], tk[16], tk[23]
            ]
            assert r.requestdatetime == tk[2][1:-1]


def test_one_tokenizer_call_even_with_filters(spark):
    raw = spark.createDataFrame([(SAMPLE,)], "value string")
    df = (
        parse_access_logs(raw)
        .where(F.col("operation") == "REST.GET.OBJECT")
        .where(F.col("httpstatus") == "200")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.count() == 1


def test_split_request_strip_quotes(spark):
    df = spark.createDataFrame([('"GET /a HTTP/1.1"',), ("-",)], "request string")
    rows = split_request(df, strip_quotes=True).collect()
    assert (rows[0].requesturi_operation, rows[0].requesturi_key, rows[0].requesturi_httpprotoversion) == (
        "GET", "/a", "HTTP/1.1"
    )
    assert (rows[1].requesturi_operation, rows[1].requesturi_key) == ("-", None)


def test_calendar_parts_follow_offset(spark):
    df = spark.createDataFrame(
        [("01/Feb/2024:01:00:00 +1000",), ("31/Feb/2024:01:00:00 +0000",), ("",)], "requestdatetime string"
    )
    rows = with_calendar_parts(df).collect()
    assert (rows[0].requestyear, rows[0].requestmonth, rows[0].requestday) == (2024, 1, 31)
    assert rows[1].requestyear is None and rows[2].requestday is None


def test_output_columns(spark):
    raw = spark.createDataFrame([(SAMPLE,)], "value string")
    assert parse_access_logs(raw).columns == [*ACCESS_LOG_COLUMNS, "malformed"]
