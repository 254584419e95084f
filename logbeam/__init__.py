"""logbeam: object-store access-log analytics on Apache Spark.

The package turns raw server access-log text into a typed, time-partitioned
Parquet table, keeps that table compact and registered in the catalog, and
reports traffic, latency and status codes by key prefix, client and time.  It
also rebuilds the folder tree implied by object keys and checks the
completeness of loaded data.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so operators compose with ``DataFrame.transform`` and
Catalyst plans the whole chain at once.

Sub-packages:

``functions``  column expressions (line grammar, key paths, status classes)
``sources``    readers for raw text folders, Parquet datasets and catalog tables
``operators``  parsing, filters, reports, key-tree and quality operators
``plans``      sinks, table registration and the end-to-end ingest jobs
``streaming``  Structured Streaming versions of the ingest and live reports
"""

from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA, RAW_FIELDS

__all__ = ["ACCESS_LOG_COLUMNS", "ACCESS_LOG_SCHEMA", "RAW_FIELDS"]
