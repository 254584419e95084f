"""Cold folders and folder grants against their definitions, applied to every folder in turn."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from builders import log_rows
from conftest import data_root

from logbeam.operators import folders
from logbeam.operators.reports import live_object_inventory
from logbeam.sources.tables import load_table

#: Made-up keys: empty names, a folder object, partitions with encoded signs, a line break.
ODD_KEYS = ["a", "/", "//x", "a/", "a/b", "é/ü/f", "t/x%3D1/y=2/f", "t/u/x%253d1/f", "t/=1/f", "t/u\nv/f", "y=1", "t/%3Dq=1/f"]


@pytest.fixture(params=["sf0.01", "odd"])
def logs(spark, request):
    rows = [
        {"bucket": "odd", "key": key, "ts": f"2026-11-0{1 + n % 3} 00:00:00", "requester": f"arn:assumed-role/r/s{n}" if n % 2 else "u/1"}
        for n, key in enumerate(ODD_KEYS)
    ]
    return load_table(spark, os.path.join(data_root(), request.param), "access_logs").unionByName(log_rows(spark, rows))


def leading(path: str) -> list[str]:
    return ["", *(path[: i + 1] for i, c in enumerate(path) if c == "/")]


def test_cold_folders_match_definition(logs):
    since = dt.datetime(2026, 11, 2)
    below = defaultdict(list)
    for row in live_object_inventory(logs).collect():
        for folder in leading(row.key):
            below[row.bucket, folder].append((row.size_bytes, max(filter(None, (row.last_written, row.last_read)), default=None)))
    cold = {node for node, objects in below.items() if all(used is None or used < since for _, used in objects)}
    want = {}
    for bucket, folder in cold:
        if not any((bucket, above) in cold for above in leading(folder) if above != folder):
            sizes, used = zip(*below[bucket, folder], strict=True)
            sizes = [s for s in sizes if s is not None]
            want[bucket, folder] = (len(used), sum(sizes) if sizes else None, max(filter(None, used), default=None))
    found = folders.cold_folders(logs, "2026-11-02").collect()
    assert len(found) == len(want) > 0
    assert {(r.bucket, r.folder): tuple(r)[2:] for r in found} == want


def home(key: str) -> str:
    out = ""
    for folder in key.split("/")[:-1]:
        if re.sub("%(25)?3D", "=", folder, flags=re.I).find("=") > 0:
            break
        out += folder + "/"
    return out


def test_grants_match_definition(logs):
    access = {operation: name for name, operations in folders.ACCESS.items() for operation in operations}
    used, every = defaultdict(set), defaultdict(set)
    for row in logs.select("requester", "bucket", "key", "operation", "httpstatus").distinct().collect():
        if row.key in ("-", "") or row.requester in ("-", "", None) or row.operation not in access:
            continue
        if re.fullmatch("2[0-9]{2}", row.httpstatus or ""):
            principal = row.requester.rpartition("/")[0] if ":assumed-role/" in row.requester else row.requester
            used[principal, row.bucket, access[row.operation]].add(home(row.key))
            every[row.bucket].add(home(row.key))
    want = set()
    for (principal, bucket, name), homes in used.items():
        is_open = {f: {h for h in every[bucket] if h.startswith(f)} <= homes for h in homes for f in leading(h)}
        for one in homes:
            highest = next((f for f in leading(one) if is_open[f]), None)
            if highest is None:
                want.add((principal, bucket, name, one, False, 1))
            else:
                covered = [h for h in homes if h.startswith(highest)]
                shared = os.path.commonprefix(covered)
                want.add((principal, bucket, name, shared[: shared.rfind("/") + 1], True, len(covered)))
    found = [tuple(r) for r in folders.folder_grants(logs).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert {r[4] for r in found} == {True, False}


def test_no_rows_give_no_folders(spark):
    none = log_rows(spark, [])
    assert folders.cold_folders(none, "2026-11-02").count() == folders.folder_grants(none).count() == 0
