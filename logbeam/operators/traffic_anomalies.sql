-- Prefix-hours whose count departs from the prefix's median by more than 5 scaled MADs.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-10-12 00:00:00',
                                  TIMESTAMP '2026-11-08 23:00:00',
                                  INTERVAL 1 HOUR)) AS hour_start
),
counts AS (
    SELECT regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
           date_trunc('hour', requesttimestamp AT TIME ZONE 'UTC') AS hour_start,
           count(*) AS requests
    FROM access_logs
    WHERE requesttimestamp IS NOT NULL
    GROUP BY 1, 2
),
grid AS (
    SELECT p.prefix, h.hour_start, coalesce(c.requests, 0) AS requests
    FROM (SELECT DISTINCT prefix FROM counts
          WHERE hour_start BETWEEN TIMESTAMP '2026-10-12 00:00:00' AND TIMESTAMP '2026-11-08 23:00:00') p
    CROSS JOIN hours h
    LEFT JOIN counts c ON c.prefix = p.prefix AND c.hour_start = h.hour_start
),
med AS (
    SELECT prefix, median(requests) AS median FROM grid GROUP BY prefix
),
mad AS (
    SELECT g.prefix, m.median, median(abs(g.requests - m.median)) AS mad
    FROM grid g JOIN med m USING (prefix)
    GROUP BY g.prefix, m.median
)
SELECT g.prefix, g.hour_start, CAST(g.requests AS BIGINT) AS requests,
       CAST(d.median AS DOUBLE) AS median, CAST(d.mad AS DOUBLE) AS mad,
       (g.requests - d.median) / (1.4826 * d.mad) AS score
FROM grid g JOIN mad d USING (prefix)
WHERE d.mad > 0 AND abs((g.requests - d.median) / (1.4826 * d.mad)) > 5
