"""Small access-log tables built row by row for hand-written cases."""

from __future__ import annotations

import datetime as dt

from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA

DEFAULTS = {
    "bucketowner": "owner",
    "bucket": "bucket-a",
    "remoteip": "192.0.2.1",
    "requester": "user/1",
    "requestid": "R1",
    "operation": "REST.GET.OBJECT",
    "key": "a/b/f.csv",
    "request": '"GET /a/b/f.csv HTTP/1.1"',
    "httpstatus": "200",
    "errorcode": "-",
    "referrer": '"-"',
    "useragent": '"sdk/1.0"',
    "versionid": "-",
    "hostid": "h",
    "sigv": "SigV4",
    "ciphersuite": "-",
    "authtype": "AuthHeader",
    "endpoint": "e.example.com",
    "tlsversion": "TLSv1.2",
    "requesturi_operation": '"GET',
}


def log_rows(spark, rows: list[dict]):
    """A typed access-log DataFrame; ``ts`` sets the time and its derived columns."""
    out = []
    for spec in rows:
        row = dict(DEFAULTS)
        ts = spec.get("ts")
        if ts is not None:
            if isinstance(ts, str):
                ts = dt.datetime.fromisoformat(ts)
            row.update(
                requesttimestamp=ts,
                requestdate=ts.date(),
                requesthour=ts.hour,
                requestdatetime=ts.strftime("%d/%b/%Y:%H:%M:%S +0000"),
            )
        row.update({k: v for k, v in spec.items() if k != "ts"})
        out.append(tuple(row.get(c) for c in ACCESS_LOG_COLUMNS))
    return spark.createDataFrame(out, ACCESS_LOG_SCHEMA)


def shuffled(spark, job) -> tuple[int, int]:
    """Rows and bytes that ``job()`` sends through shuffles."""
    context, gateway = spark.sparkContext._jsc.sc(), spark.sparkContext._gateway

    def sent() -> tuple[int, int]:
        context.listenerBus().waitUntilEmpty()
        none = gateway.jvm.java.util.ArrayList()
        stages = context.statusStore().stageList(none, False, False, gateway.new_array(gateway.jvm.double, 0), none)
        found = [stages.apply(i) for i in range(stages.size())]
        return sum(s.shuffleWriteRecords() for s in found), sum(s.shuffleWriteBytes() for s in found)

    rows, size = sent()
    job()
    return tuple(after - before for after, before in zip(sent(), (rows, size), strict=True))
