-- Requests and bytes by client family, by referrer and by endpoint.
WITH t AS (
    SELECT regexp_extract(useragent, '^"?([^/ "]*)', 1) AS client_family,
           referrer, endpoint, bytessent
    FROM access_logs
)
SELECT 'client_family' AS dimension, client_family AS value,
       count(*) AS requests, CAST(sum(bytessent) AS BIGINT) AS bytes_sent
FROM t GROUP BY 2
UNION ALL
SELECT 'referrer', referrer, count(*), CAST(sum(bytessent) AS BIGINT) FROM t GROUP BY 2
UNION ALL
SELECT 'endpoint', endpoint, count(*), CAST(sum(bytessent) AS BIGINT) FROM t GROUP BY 2
