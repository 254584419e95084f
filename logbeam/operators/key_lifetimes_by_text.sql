-- First and last request of every key, times compared as text.
SELECT key, min(requestdatetime) AS first_seen, max(requestdatetime) AS last_seen
FROM access_logs
GROUP BY key
