-- Requests per database and hour of day, daily mean and busiest day.
WITH timed AS (
    SELECT string_split(key, '/')[3] AS database, requesthour AS hour_of_day, requestdate
    FROM access_logs
    WHERE requesttimestamp IS NOT NULL
),
per_day AS (
    SELECT database, hour_of_day, requestdate, count(*) AS n
    FROM timed GROUP BY 1, 2, 3
)
SELECT database, hour_of_day,
       CAST(sum(n) AS BIGINT) AS requests,
       sum(n) / (SELECT count(DISTINCT requestdate) FROM timed) AS mean_per_day,
       max(n) AS peak_day_requests
FROM per_day
GROUP BY 1, 2
