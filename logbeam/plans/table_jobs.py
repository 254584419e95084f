"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a session and ``tables_dir``, a folder holding the tables
as ``<name>.parquet`` (``access_logs``, ``raw_log_lines``, ``quality_rules``,
``load_runs``), runs one report or job and returns the result as a DataFrame.  Jobs
that save tables write under the session's shared checkpoint folder and
return the saved table read back.  Dates, request IDs and clients to look
for have no defaults; limits and table names do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.operators import audit, datasets, filters, folders, forecast, keys, latency, quality, reports, traffic, tree
from logbeam.operators.parse import parse_access_logs
from logbeam.plans import sinks
from logbeam.schema import ACCESS_LOG_COLUMNS, PARTITION_COLUMNS
from logbeam.session import new_work_dir, use_utc
from logbeam.sources.tables import load_table, table_path


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "access_logs")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "raw_log_lines")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.key_path_edges(_logs(spark, tables_dir))


def _relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.relationships(_edges(spark, tables_dir))


# Parsing ---------------------------------------------------------------

PARSE_OUTPUT = ["log_file", "line_no", *ACCESS_LOG_COLUMNS, "malformed"]


def parse_lines(spark: SparkSession, tables_dir: str, on_malformed: str = "keep") -> DataFrame:
    """Every delivered raw line as a typed row, with its file and line number."""
    raw = _raw(spark, tables_dir)
    parsed = parse_access_logs(raw, on_malformed=on_malformed, keep=["log_file", "line_no"])
    extra = ["_corrupt_record"] if on_malformed == "flag" else []
    return parsed.select(*PARSE_OUTPUT, *extra)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw day folder, lines dated before or after the folder's day."""
    return audit.late_line_audit(_raw(spark, tables_dir))


def delivery_file_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered log file, its valid share, request-time span and delivery delay."""
    return audit.delivery_file_health(_raw(spark, tables_dir))


# Key paths -------------------------------------------------------------


def key_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading five levels of each distinct key."""
    return keys.key_levels_table(_logs(spark, tables_dir))


def key_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix, file, lengths and depth of each distinct key."""
    return keys.key_parts(_logs(spark, tables_dir))


def top_level_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct first key segments."""
    return keys.top_level_systems(_logs(spark, tables_dir))


def table_paths(spark: SparkSession, tables_dir: str, dates, max_length=50) -> DataFrame:
    """Distinct system/zone/source/folder/table paths on the given dates."""
    return keys.table_paths(_logs(spark, tables_dir), dates, max_length)


def storage_areas(spark: SparkSession, tables_dir: str, exclude_zones=("config",)) -> DataFrame:
    """Distinct storage areas, zones, databases and areas outside excluded zones."""
    return keys.storage_areas(_logs(spark, tables_dir), exclude_zones)


def zone_databases(spark: SparkSession, tables_dir: str, zone="curated") -> DataFrame:
    """Distinct databases and areas of one zone."""
    return keys.zone_databases(_logs(spark, tables_dir), zone)


def zone_keys(spark: SparkSession, tables_dir: str, zone="curated") -> DataFrame:
    """Distinct keys of one zone."""
    return keys.zone_keys(_logs(spark, tables_dir), zone)


# Lookups, sorts, limits ----------------------------------------------


def active_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct UTC hours with requests."""
    return traffic.active_hours(_logs(spark, tables_dir))


def request_lookup(spark: SparkSession, tables_dir: str, request_id: str) -> DataFrame:
    """All records of one request ID."""
    return filters.request_lookup(_logs(spark, tables_dir), request_id)


def sort_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records in request-time order, untimed first."""
    return filters.sort_requests(_logs(spark, tables_dir)).select(*ACCESS_LOG_COLUMNS)


def preview(spark: SparkSession, tables_dir: str, n=10) -> DataFrame:
    """A few records."""
    return filters.preview(_logs(spark, tables_dir), n).select(*ACCESS_LOG_COLUMNS)


# Traffic reports -----------------------------------------------------

PREFIX_SECOND_STATS_COLUMNS = [
    "requestdate", "requesthour", "prefix", "operation", "useragent",
    "minute", "seconds", "request_count", "avg_turnaroundtime",
]


def _saved_by_date(spark: SparkSession, tables_dir: str, report, table: str, date) -> DataFrame:
    """Save a report as a table partitioned by request date: one date of it, or all."""
    logs, path = _logs(spark, tables_dir), new_work_dir(spark, table)
    if date is None:
        return sinks.materialize(report(logs), table, path, ["requestdate"])
    return sinks.materialize_date(report(filters.on_dates(logs, [date])), table, path, date)


def prefix_second_stats(spark: SparkSession, tables_dir: str, table="prefix_second_stats", date=None) -> DataFrame:
    """Requests and mean processing time per prefix and second, saved as a table by request date.

    With ``date`` only that day's logs are read, and only that day of the table is replaced.
    """
    saved = _saved_by_date(spark, tables_dir, traffic.prefix_second_stats, table, date)
    return saved.select(*PREFIX_SECOND_STATS_COLUMNS)


def save_traffic_reports(logs: DataFrame, tables: dict[str, str]) -> None:
    """Save the per-second traffic report and the status report in full, under the given table names."""
    use_utc(logs.sparkSession)
    for report, name in tables.items():
        path = new_work_dir(logs.sparkSession, report)
        sinks.materialize(getattr(traffic, report)(logs), name, path, ["requestdate"])


def refresh_traffic_reports(logs: DataFrame, tables: dict[str, str], start, end) -> None:
    """Renew both saved reports for the request dates ``[start, end)`` after new records arrived.

    Only these dates of the log table are read, and only they are replaced.
    """
    use_utc(logs.sparkSession)
    day = F.col("requestdate")
    chosen = logs.where((day >= F.lit(str(start)).cast("date")) & (day < F.lit(str(end)).cast("date")))
    for report, name in tables.items():
        sinks.replace_dates(getattr(traffic, report)(chosen), name, start, end)


def _view_of_logs(spark: SparkSession, tables_dir: str, view: str, sql: str) -> DataFrame:
    """Publish a report's SQL as a view over the log files.

    The files are registered as an external table (no data is copied; one
    table per location, named from a digest of it), so the view always
    reflects their contents.
    """
    use_utc(spark)
    location = table_path(tables_dir, "access_logs")
    table = f"access_logs_at_{hashlib.sha1(location.encode()).hexdigest()[:12]}"
    file = spark.read.parquet(location).select("_metadata.file_path").first()
    parts = [c for c in PARTITION_COLUMNS if file and f"/{c}=" in file[0]]
    sinks.register_from_parquet(spark, table, location, partition_by=parts)
    return sinks.publish_view(spark, view, sql.format(table=table))


def prefix_request_rate(spark: SparkSession, tables_dir: str, view="prefix_request_rate") -> DataFrame:
    """Per-second request rate per prefix, published as a reusable catalog view."""
    return _view_of_logs(spark, tables_dir, view, traffic.PREFIX_REQUEST_RATE_VIEW_SQL)


def prefix_request_rate_merged_days(
    spark: SparkSession, tables_dir: str, view="prefix_request_rate_merged_days"
) -> DataFrame:
    """The rate view with the same clock second of different days merged."""
    return _view_of_logs(spark, tables_dir, view, traffic.MERGED_DAYS_RATE_VIEW_SQL)


def hot_prefixes(spark: SparkSession, tables_dir: str, threshold=5500) -> DataFrame:
    """Prefix-seconds above the per-prefix request-rate limit."""
    return traffic.hot_prefixes(traffic.prefix_request_rate(_logs(spark, tables_dir)), threshold)


HTTP_STATUS_COLUMNS = ["requestdate", "requesttimestamp", "useragent", "httpstatus", "event_count"]


def http_status_counts(spark: SparkSession, tables_dir: str, table="http_status_counts", date=None) -> DataFrame:
    """Per-second status counts, saved as a table by request date; ``date`` renews one day of it."""
    saved = _saved_by_date(spark, tables_dir, traffic.http_status_counts, table, date)
    return saved.select(*HTTP_STATUS_COLUMNS)


def http_status_counts_hourly(spark: SparkSession, tables_dir: str, table="http_status_counts_hourly") -> DataFrame:
    """Status counts per UTC hour, saved as a table partitioned by request date."""
    report = traffic.http_status_counts(_logs(spark, tables_dir), "hour")
    report = report.withColumnRenamed("requesttimestamp", "hour_start")
    saved = sinks.materialize(report, table, path=new_work_dir(spark, table), partition_by=["requestdate"])
    return saved.select("requestdate", "hour_start", "useragent", "httpstatus", "event_count")


def local_hour_traffic(spark: SparkSession, tables_dir: str, date, tz: str) -> DataFrame:
    """One UTC date's requests by local date and hour."""
    return traffic.local_hour_traffic(_logs(spark, tables_dir), date, tz)


def agent_hourly_counts(spark: SparkSession, tables_dir: str, useragent: str, dates) -> DataFrame:
    """Hourly counts of one client on chosen dates, in time order."""
    return traffic.agent_hourly_counts(_logs(spark, tables_dir), useragent, dates)


def key_lifetimes(spark: SparkSession, tables_dir: str, table="key_lifetimes") -> DataFrame:
    """First and last request time per key, saved as a catalog table."""
    report = traffic.key_lifetimes(_logs(spark, tables_dir))
    return sinks.materialize(report, table, path=new_work_dir(spark, table))


def key_lifetimes_by_text(spark: SparkSession, tables_dir: str, table="key_lifetimes_by_text") -> DataFrame:
    """First and last request per key by raw time text, saved as a catalog table."""
    report = traffic.key_lifetimes(_logs(spark, tables_dir), by="requestdatetime")
    return sinks.materialize(report, table, path=new_work_dir(spark, table))


def zone_operation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and latency statistics of object reads and writes per zone."""
    return traffic.zone_operation_stats(_logs(spark, tables_dir))


def key_read_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and latency of reads per key."""
    return traffic.key_read_stats(_logs(spark, tables_dir))


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest request time."""
    return traffic.time_coverage(_logs(spark, tables_dir))


def clock_minute_count(spark: SparkSession, tables_dir: str, at="12:00") -> DataFrame:
    """Requests on any date in the clock minute of ``at``."""
    return traffic.clock_minute_count(_logs(spark, tables_dir), at)


# Extended reports ----------------------------------------------------


def small_file_fragmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prefix, how many objects are small, from each object's latest logged size."""
    return reports.small_file_fragmentation(_logs(spark, tables_dir))


def latency_percentiles_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of total and turnaround time per prefix and operation."""
    return reports.latency_percentiles_by_prefix(_logs(spark, tables_dir))


def status_mix_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each HTTP status among the requests of every UTC hour."""
    return reports.status_mix_hourly(_logs(spark, tables_dir))


def client_referrer_endpoint_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes by client family, by referrer and by endpoint."""
    return reports.client_referrer_endpoint_traffic(_logs(spark, tables_dir))


def objects_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request ID: records, distinct keys and distinct operations."""
    return reports.objects_per_request(_logs(spark, tables_dir))


def database_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database (key segment 3) and UTC hour of day: requests, daily mean and busiest day."""
    return reports.database_traffic_profile(_logs(spark, tables_dir))


def traffic_anomalies(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Prefix-hours whose request count departs sharply from the prefix's norm, by default over all logged hours."""
    return reports.traffic_anomalies(_logs(spark, tables_dir), start, end)


def throttled_prefix_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix-seconds with at least one throttled request (503 or SlowDown), with their traffic."""
    return reports.throttled_prefix_seconds(_logs(spark, tables_dir))


def live_object_inventory(spark: SparkSession, tables_dir: str, table="live_object_inventory") -> DataFrame:
    """Objects that still exist, with size, last write and last read, saved as a catalog table."""
    report = reports.live_object_inventory(_logs(spark, tables_dir))
    return sinks.materialize(report, table, path=new_work_dir(spark, table))


def error_rate_by_prefix_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client (4xx) and server (5xx) error counts and share per prefix, date and hour."""
    return reports.error_rate_by_prefix_hour(_logs(spark, tables_dir))


def top_keys(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """The ``k`` most requested keys of each date; ties at the boundary are kept."""
    return reports.top_keys(_logs(spark, tables_dir), k)


def top_requesters_by_bytes(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """The ``k`` principals with the most bytes sent over the whole log; ties kept."""
    return reports.top_requesters_by_bytes(_logs(spark, tables_dir), k)


def bytes_by_bucket_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes sent and bytes written per bucket, date and operation."""
    return reports.bytes_by_bucket_day(_logs(spark, tables_dir))


def requester_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per principal and date: requests, distinct addresses, distinct keys and errors."""
    return reports.requester_activity(_logs(spark, tables_dir))


def approx_distinct_keys_by_prefix_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and an HLL estimate of distinct keys per prefix and date."""
    return reports.approx_distinct_keys_by_prefix_day(_logs(spark, tables_dir))


def latency_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and worst total and turnaround time per operation and UTC hour of day."""
    return reports.latency_by_hour_of_day(_logs(spark, tables_dir))


def security_posture_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket, legacy-signature, plaintext, anonymous, presigned and denied requests."""
    return reports.security_posture_by_bucket(_logs(spark, tables_dir))


def error_code_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per operation, status and error code."""
    return reports.error_code_breakdown(_logs(spark, tables_dir))


def storage_growth_by_prefix_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prefix and date, objects created and removed and bytes written."""
    return reports.storage_growth_by_prefix_day(_logs(spark, tables_dir))


def prefix_rate_limit_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prefix, the busiest second's reads and writes against the store's limits."""
    return reports.prefix_rate_limit_headroom(_logs(spark, tables_dir))


# Audits --------------------------------------------------------------


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hours between the first and last request with no request at all."""
    return audit.missing_hours(_logs(spark, tables_dir))


def partition_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys and bytes sent per (requestdate, requesthour), NULL pair included."""
    return audit.partition_volume(_logs(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request date: rows, distinct rows, extra copies and records seen more than once."""
    return audit.duplicate_deliveries(_logs(spark, tables_dir))


# Quality -------------------------------------------------------------


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present share of every log column, NULL-only and with placeholders."""
    logs = _logs(spark, tables_dir)
    return quality.completeness(logs.select(*ACCESS_LOG_COLUMNS))


def verify_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured completeness rules over the log table."""
    rules = load_table(spark, tables_dir, "quality_rules")
    return quality.verify(_logs(spark, tables_dir), rules)


def failed_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed completeness constraints with messages."""
    return quality.failed_constraints(verify_log_quality(spark, tables_dir))


# Key tree ------------------------------------------------------------


def key_path_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of every distinct key of the log table."""
    return _edges(spark, tables_dir)


def key_tree_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (parent, object, type) relationships of the name-identified key tree."""
    return _relationships(spark, tables_dir)


def relationship_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of relationships, as one row."""
    return tree.relationship_count(_relationships(spark, tables_dir))


def files_per_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent name (NULL root included), its children typed ``file``; zero kept."""
    return tree.files_per_parent(_relationships(spark, tables_dir))


def tree_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaf edge of every key: key, parent, object and file (object equals file)."""
    return tree.tree_files(_logs(spark, tables_dir))


def partitioned_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf edges whose parent is a ``name=value`` folder with a literal '='."""
    return tree.partitioned_files(_logs(spark, tables_dir))


def tree_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-leaf edge: key, level, parent, object and file."""
    return tree.tree_folders(_edges(spark, tables_dir))


def distinct_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names used above a leaf anywhere, as ``folder``."""
    return tree.distinct_folders(_edges(spark, tables_dir))


def tree_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parent and child names once each, as ``stage``; the NULL root once."""
    return tree.tree_entities(_relationships(spark, tables_dir))


def node_root_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest parent steps from the root to each name of the name-identified tree."""
    return tree.node_root_distance(_edges(spark, tables_dir))


def folder_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder, partition and file nodes identified by full path, with roll-ups."""
    return tree.folder_catalog(_logs(spark, tables_dir))


def hierarchy_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node-type sequences (e.g. ``folder/folder/partition/file``) per top-level prefix."""
    return tree.hierarchy_shapes(_logs(spark, tables_dir))


# Sinks over the log table -------------------------------------------


def write_subset(spark: SparkSession, tables_dir: str, n=100_000) -> DataFrame:
    """Write a trial copy of at most ``n`` rows; return what is there."""
    logs = _logs(spark, tables_dir).select(*ACCESS_LOG_COLUMNS)
    dest = new_work_dir(spark, "subset")
    sinks.write_subset(logs, dest, n)
    return spark.read.parquet(dest).select(*ACCESS_LOG_COLUMNS)


# Models --------------------------------------------------------------


def turnaround_time_model(spark: SparkSession, tables_dir: str, split_date) -> DataFrame:
    """Train and evaluate the processing-time model; save it and its test predictions."""
    from logbeam.operators import models

    work = new_work_dir(spark, "turnaround-model")
    return models.turnaround_time_model(
        _logs(spark, tables_dir), split_date, f"{work}/model", f"{work}/predictions"
    )


def traffic_clusters(spark: SparkSession, tables_dir: str, k=4) -> DataFrame:
    """Databases grouped by the shape of their hourly traffic."""
    from logbeam.operators import models

    return models.traffic_clusters(_logs(spark, tables_dir), k)


def outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SOS outlier probability of every request's processing time among its peers."""
    from logbeam.operators import models

    return models.outlier_scores(_logs(spark, tables_dir))


def frequent_keys_approx(spark: SparkSession, tables_dir: str, support=0.01, error=0.005) -> DataFrame:
    """Heavy-hitter keys per bucket from mergeable bounded summaries."""
    from logbeam.operators import sketches

    return sketches.frequent_keys_approx(_logs(spark, tables_dir), support, error)


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of activity per client address (batch form)."""
    from logbeam.operators import sessions

    return sessions.client_sessions(_logs(spark, tables_dir))


# Datasets and load ------------------------------------------------------


def discover_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and partition columns that the object keys imply."""
    return datasets.discover_tables(_logs(spark, tables_dir))


def dataset_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets written to by principals that had read another within the hour."""
    return datasets.dataset_dependencies(_logs(spark, tables_dir))


def heavy_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and folders that draw at least 1% of their bucket's requests beyond their own heavy parts."""
    return datasets.heavy_folders(_logs(spark, tables_dir))


def cold_folders(spark: SparkSession, tables_dir: str, since: str) -> DataFrame:
    """Whole folders without a read or write since a time, to delete or move to cheaper storage."""
    return folders.cold_folders(_logs(spark, tables_dir), since)


def folder_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest folders that cover what each principal read, wrote or deleted."""
    return folders.folder_grants(_logs(spark, tables_dir))


def requests_in_flight_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most requests in progress at the same moment per prefix and day."""
    return latency.requests_in_flight(_logs(spark, tables_dir))


def weekly_latency_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly latency quantiles, from summaries saved by request date."""
    path = new_work_dir(spark, "latency-summaries")
    latency.summarise_latency(_logs(spark, tables_dir), path)
    return latency.latency_from_summaries(spark, path)


def database_traffic_forecast(
    spark: SparkSession, tables_dir: str, start: str, split: str, end: str
) -> DataFrame:
    """Hourly requests per database from ``split`` to ``end``, forecast from those since ``start``."""
    logs, path = _logs(spark, tables_dir), new_work_dir(spark, "traffic-model")
    forecast.train_traffic_model(logs, start, split, path)
    return forecast.forecast_traffic(spark, path, split, end, logs)
