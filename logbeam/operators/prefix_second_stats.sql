-- Requests and mean turnaround time per prefix, operation, client and UTC second.
SELECT requestdate,
       requesthour,
       regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
       operation,
       useragent,
       CAST(minute(requesttimestamp AT TIME ZONE 'UTC') AS INTEGER) AS minute,
       CAST(second(requesttimestamp AT TIME ZONE 'UTC') AS INTEGER) AS seconds,
       count(*) AS request_count,
       avg(turnaroundtime) AS avg_turnaroundtime
FROM access_logs
GROUP BY 1, 2, 3, 4, 5, 6, 7
