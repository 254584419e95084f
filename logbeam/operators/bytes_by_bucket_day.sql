-- Requests, bytes sent and bytes written per bucket, date and operation.
SELECT bucket, requestdate, operation,
       count(*) AS requests,
       CAST(sum(bytessent) AS BIGINT) AS bytes_sent,
       CAST(sum(objectsize) FILTER (WHERE operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.PUT.PART')) AS BIGINT) AS bytes_written
FROM access_logs
GROUP BY 1, 2, 3
