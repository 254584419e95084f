-- Share of each HTTP status among the requests of every UTC hour.
SELECT hour_start, httpstatus, event_count,
       event_count / sum(event_count) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT date_trunc('hour', requesttimestamp AT TIME ZONE 'UTC') AS hour_start,
           httpstatus,
           count(*) AS event_count
    FROM access_logs
    GROUP BY 1, 2
)
