"""Structured Streaming jobs over newly delivered log data.

Delivered raw lines land as files of line records (folder, file, line
number, text).  The ingest stream parses them into the typed table and a
quarantine with Spark's exactly-once file sink.  The live reports write
one set of partial counts per micro-batch, keyed by batch id and written
idempotently, and are read by summing the partials: every line counts
however late it arrives, no unbounded streaming state is kept, and a
restarted stream replays an unfinished batch over the same output.
"""
