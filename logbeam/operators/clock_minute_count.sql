-- Requests on any date at UTC 12:00.
SELECT count(*) AS request_count
FROM access_logs
WHERE hour(requesttimestamp AT TIME ZONE 'UTC') = 12
  AND minute(requesttimestamp AT TIME ZONE 'UTC') = 0
