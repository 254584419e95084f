-- Per prefix and date: distinct objects created and removed, bytes written, successful requests only.
SELECT regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
       requestdate,
       count(DISTINCT key) FILTER (WHERE operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD')) AS objects_created,
       CAST(sum(objectsize) FILTER (WHERE operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.PUT.PART')) AS BIGINT) AS bytes_written,
       count(DISTINCT key) FILTER (WHERE operation IN ('REST.DELETE.OBJECT', 'REST.POST.MULTI_OBJECT_DELETE',
                                                      'BATCH.DELETE.OBJECT', 'S3.EXPIRE.OBJECT')) AS objects_removed
FROM access_logs
WHERE regexp_full_match(httpstatus, '2[0-9][0-9]') AND requestdate IS NOT NULL
GROUP BY 1, 2
