"""Every report that has a reference SQL text returns exactly what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables; results are compared
as multisets, with floating-point values to nine significant digits.
"""

from __future__ import annotations

from importlib import resources

import pytest

from conftest import JOB_PARAMETERS, duck_rows, rows_of
from logbeam.plans import table_jobs
from logbeam.sql import reference_sql

NAMES = sorted(
    p.name[: -len(".sql")]
    for p in resources.files("logbeam.operators").iterdir()
    if p.name.endswith(".sql")
)


def test_every_sql_has_a_job():
    assert NAMES
    for name in NAMES:
        assert callable(getattr(table_jobs, name)), name


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, tables):
    from conftest import data_root

    tables_dir = f"{data_root()}/{tables}"
    got = rows_of(getattr(table_jobs, name)(spark, tables_dir, **JOB_PARAMETERS.get(name, {})).collect())
    want = rows_of(duck_rows(tables_dir, reference_sql(name)))
    assert len(got) == len(want)
    assert got == want
