-- First and last request time of every key.
SELECT key,
       min(requesttimestamp AT TIME ZONE 'UTC') AS first_seen,
       max(requesttimestamp AT TIME ZONE 'UTC') AS last_seen
FROM access_logs
GROUP BY key
