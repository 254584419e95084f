-- Rows, distinct rows, extra copies and repeated records per request date.
WITH copies AS (
    SELECT bucketowner, bucket, requestdatetime, remoteip, requester, requestid, operation, key, request, httpstatus, errorcode, bytessent, objectsize, totaltime, turnaroundtime, referrer, useragent, versionid, hostid, sigv, ciphersuite, authtype, endpoint, tlsversion, requesturi_operation, requesturi_key, requesturi_httpprotoversion, requesttimestamp, requestdate, requesthour, count(*) AS copies
    FROM access_logs
    GROUP BY bucketowner, bucket, requestdatetime, remoteip, requester, requestid, operation, key, request, httpstatus, errorcode, bytessent, objectsize, totaltime, turnaroundtime, referrer, useragent, versionid, hostid, sigv, ciphersuite, authtype, endpoint, tlsversion, requesturi_operation, requesturi_key, requesturi_httpprotoversion, requesttimestamp, requestdate, requesthour
)
SELECT requestdate,
       CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE copies > 1) AS repeated_records
FROM copies
GROUP BY requestdate
