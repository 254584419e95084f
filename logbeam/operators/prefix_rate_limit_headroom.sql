-- Per prefix, the busiest second's object reads and writes as shares of 5,500 and 3,500 per second.
WITH per_second AS (
    SELECT regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
           requesttimestamp,
           count(*) FILTER (WHERE operation IN ('REST.GET.OBJECT', 'REST.HEAD.OBJECT')) AS reads,
           count(*) FILTER (WHERE operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD',
                                                'REST.PUT.PART', 'REST.DELETE.OBJECT',
                                                'REST.POST.MULTI_OBJECT_DELETE')) AS writes
    FROM access_logs
    WHERE requesttimestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT prefix,
       max(reads) AS peak_reads_per_second,
       max(writes) AS peak_writes_per_second,
       max(reads) / 5500 AS read_limit_share,
       max(writes) / 3500 AS write_limit_share
FROM per_second
GROUP BY prefix
