-- Earliest and latest request time, timed and untimed row counts.
SELECT min(requesttimestamp AT TIME ZONE 'UTC') AS first_request,
       max(requesttimestamp AT TIME ZONE 'UTC') AS last_request,
       count(requesttimestamp) AS timed_rows,
       count(*) - count(requesttimestamp) AS untimed_rows
FROM access_logs
