-- UTC hours between the first and last request with no request.
WITH present AS (
    SELECT DISTINCT date_trunc('hour', requesttimestamp AT TIME ZONE 'UTC') AS hour_start
    FROM access_logs
    WHERE requesttimestamp IS NOT NULL
),
span AS (SELECT min(hour_start) AS lo, max(hour_start) AS hi FROM present)
SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span WHERE lo IS NOT NULL
EXCEPT
SELECT hour_start FROM present
