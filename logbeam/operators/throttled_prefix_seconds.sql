-- Prefix-seconds with throttled requests, with all traffic in that second.
SELECT regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
       requesttimestamp AT TIME ZONE 'UTC' AS requesttimestamp,
       count(*) FILTER (WHERE httpstatus = '503' OR errorcode = 'SlowDown') AS throttled,
       count(*) AS requests,
       count(DISTINCT operation) AS operations
FROM access_logs
WHERE requesttimestamp IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE httpstatus = '503' OR errorcode = 'SlowDown') > 0
