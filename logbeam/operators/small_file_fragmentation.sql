-- Small-file counts per prefix from each key's latest logged size.
WITH sized AS (
    SELECT key, objectsize,
           row_number() OVER (PARTITION BY key ORDER BY requesttimestamp DESC, objectsize DESC) AS rn
    FROM access_logs
    WHERE objectsize IS NOT NULL AND requesttimestamp IS NOT NULL AND key NOT IN ('-', '')
)
SELECT regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
       count(*) AS objects,
       count(*) FILTER (WHERE objectsize < 1048576) AS under_1mib,
       count(*) FILTER (WHERE objectsize >= 1048576 AND objectsize < 134217728) AS mib_1_to_128,
       count(*) FILTER (WHERE objectsize >= 134217728) AS over_128mib,
       CAST(sum(objectsize) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE objectsize < 1048576) / count(*) AS small_share
FROM sized
WHERE rn = 1
GROUP BY 1
