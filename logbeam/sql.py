"""Reference SQL texts kept beside the operators they describe.

Each ``<name>.sql`` file under ``logbeam/operators/`` states in plain SQL
(DuckDB dialect, over tables registered as views under their own names)
what the report ``<name>`` returns.  The test suite runs both and
compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return resources.files("logbeam.operators").joinpath(f"{name}.sql").read_text()
