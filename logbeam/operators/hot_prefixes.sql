-- Prefix-seconds with more than 5,500 requests.
SELECT *
FROM (
    SELECT requestdate,
           requesthour,
           regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
           operation,
           CAST(minute(requesttimestamp AT TIME ZONE 'UTC') AS INTEGER) AS requestminute,
           CAST(second(requesttimestamp AT TIME ZONE 'UTC') AS INTEGER) AS requestsecond,
           count(*) AS num_simultaneous_requests,
           avg(bytessent) AS avg_bytessent
    FROM access_logs
    GROUP BY 1, 2, 3, 4, 5, 6
)
WHERE num_simultaneous_requests > 5500
