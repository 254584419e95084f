WITH spans AS (
  SELECT CASE WHEN key LIKE '%/%' THEN regexp_extract(key, '^(.*/)', 1, 's') ELSE '' END AS prefix,
         requesttimestamp AS begins, requesttimestamp + to_milliseconds(totaltime) AS ends
  FROM access_logs
  WHERE requesttimestamp IS NOT NULL AND totaltime >= 0
), moments AS (
  SELECT prefix, begins, count(*) AS n FROM spans GROUP BY ALL
), flying AS (
  SELECT m.prefix, m.begins, any_value(m.n) AS n, count(*) AS in_flight
  FROM moments m JOIN spans s ON s.prefix = m.prefix AND m.begins BETWEEN s.begins AND s.ends
  GROUP BY m.prefix, m.begins
)
SELECT prefix, CAST(begins AS DATE) AS start_date, sum(n)::BIGINT AS requests, max(in_flight) AS peak_in_flight,
       arg_min(begins, (-in_flight, begins)) AS peak_at
FROM flying
GROUP BY ALL
