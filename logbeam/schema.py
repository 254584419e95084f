"""The typed access-log table: column names, order and types.

Column order matters: positional inserts (``DataFrameWriter.insertInto``)
bind by position, so every writer selects columns in this order.
"""

from pyspark.sql import types as T

# The 24 space-separated fields of one access-log line, in line order.
RAW_FIELDS = [
    "bucketowner",
    "bucket",
    "requestdatetime",
    "remoteip",
    "requester",
    "requestid",
    "operation",
    "key",
    "request",
    "httpstatus",
    "errorcode",
    "bytessent",
    "objectsize",
    "totaltime",
    "turnaroundtime",
    "referrer",
    "useragent",
    "versionid",
    "hostid",
    "sigv",
    "ciphersuite",
    "authtype",
    "endpoint",
    "tlsversion",
]

# Raw fields holding whole numbers; '-' and other non-numbers become NULL.
METRIC_FIELDS = ["bytessent", "objectsize", "totaltime", "turnaroundtime"]

# Columns derived from the raw fields.
REQUEST_PARTS = [
    "requesturi_operation",
    "requesturi_key",
    "requesturi_httpprotoversion",
]
TIME_COLUMNS = ["requesttimestamp", "requestdate", "requesthour"]
PARTITION_COLUMNS = ["requestdate", "requesthour"]

ACCESS_LOG_COLUMNS = RAW_FIELDS + REQUEST_PARTS + TIME_COLUMNS

# Fields that are text in the stored table (all raw fields but the metrics).
STRING_FIELDS = [c for c in RAW_FIELDS if c not in METRIC_FIELDS]

# Text form of requestdatetime, e.g. 06/Feb/2019:00:00:38 +0000.
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _type_of(name):
    if name in METRIC_FIELDS:
        return T.LongType()
    if name == "requesttimestamp":
        return T.TimestampType()
    if name == "requestdate":
        return T.DateType()
    if name == "requesthour":
        return T.IntegerType()
    return T.StringType()


ACCESS_LOG_SCHEMA = T.StructType(
    [T.StructField(c, _type_of(c), True) for c in ACCESS_LOG_COLUMNS]
)

# DDL column list of the table, in order, for CREATE TABLE statements.
ACCESS_LOG_DDL = ", ".join(
    f"`{f.name}` {f.dataType.simpleString().upper()}" for f in ACCESS_LOG_SCHEMA.fields
)

# The raw text table delivered by the log service, one row per line.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_folder", T.StringType(), True),
        T.StructField("log_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
