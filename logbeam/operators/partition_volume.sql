-- Rows, distinct keys and bytes sent per date-hour partition.
SELECT requestdate, requesthour,
       count(*) AS rows,
       count(DISTINCT key) AS distinct_keys,
       CAST(sum(bytessent) AS BIGINT) AS bytes_sent
FROM access_logs
GROUP BY 1, 2
