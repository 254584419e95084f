-- Objects seen since their last removal, with their latest size, write and read.
WITH events AS (
    SELECT bucket, key, objectsize, operation,
           requesttimestamp AT TIME ZONE 'UTC' AS request_time,
           coalesce(regexp_full_match(httpstatus, '2[0-9][0-9]'), false) AS done
    FROM access_logs
    WHERE requesttimestamp IS NOT NULL AND key NOT IN ('-', '')
), removals AS (
    SELECT bucket, key, max(request_time) AS removed
    FROM events
    WHERE operation = 'S3.EXPIRE.OBJECT'
       OR done AND operation IN ('REST.DELETE.OBJECT', 'REST.POST.MULTI_OBJECT_DELETE', 'BATCH.DELETE.OBJECT')
    GROUP BY bucket, key
), sightings AS (
    SELECT e.*, operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD') AS is_write
    FROM events e
    LEFT JOIN removals r ON e.bucket IS NOT DISTINCT FROM r.bucket AND e.key = r.key
    WHERE done
      AND operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD', 'REST.GET.OBJECT', 'REST.HEAD.OBJECT')
      AND (removed IS NULL OR request_time > removed)
)
SELECT bucket,
       key,
       first(objectsize ORDER BY request_time DESC, objectsize DESC) FILTER (objectsize IS NOT NULL) AS size_bytes,
       max(request_time) FILTER (is_write) AS last_written,
       max(request_time) FILTER (operation = 'REST.GET.OBJECT') AS last_read
FROM sightings
GROUP BY bucket, key
