"""Reports plan without Python: no UDF or pandas node outside those that need one."""

from __future__ import annotations

import inspect

import pytest

from conftest import JOB_PARAMETERS
from logbeam.plans import table_jobs

# Jobs that run pandas code on purpose, and jobs that write or train when called.
PYTHON_BY_DESIGN = {"frequent_keys_approx", "outlier_scores", "heavy_folders"}
NOT_PLANNED_HERE = {
    "prefix_second_stats", "http_status_counts", "key_lifetimes", "write_subset",
    "turnaround_time_model", "traffic_clusters", "node_root_distance", "database_traffic_forecast",
}
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = sorted(
    name
    for name, fn in vars(table_jobs).items()
    if inspect.isfunction(fn)
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and not name.startswith("_")
    and fn.__module__ == table_jobs.__name__
    and name not in PYTHON_BY_DESIGN | NOT_PLANNED_HERE
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    df = getattr(table_jobs, name)(spark, sf0001, **JOB_PARAMETERS.get(name, {}))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_python_jobs_are_the_listed_ones(spark, sf0001):
    df = table_jobs.frequent_keys_approx(spark, sf0001)
    assert "MapInPandas" in df._jdf.queryExecution().executedPlan().toString()
