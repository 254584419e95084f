-- Records, distinct keys and distinct operations per request ID.
SELECT requestid,
       count(*) AS records,
       count(DISTINCT key) AS distinct_keys,
       count(DISTINCT operation) AS operations
FROM access_logs
GROUP BY requestid
