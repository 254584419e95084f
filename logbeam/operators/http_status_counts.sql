-- Requests per request date, second, client and HTTP status.
SELECT requestdate,
       date_trunc('second', requesttimestamp AT TIME ZONE 'UTC') AS requesttimestamp,
       useragent,
       httpstatus,
       count(*) AS event_count
FROM access_logs
GROUP BY 1, 2, 3, 4
