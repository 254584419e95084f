-- Requests per request date, UTC hour, client and HTTP status.
SELECT requestdate,
       date_trunc('hour', requesttimestamp AT TIME ZONE 'UTC') AS hour_start,
       useragent,
       httpstatus,
       count(*) AS event_count
FROM access_logs
GROUP BY 1, 2, 3, 4
