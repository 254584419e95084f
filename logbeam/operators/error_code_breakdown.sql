-- Failed requests per operation, status and error code.
SELECT operation, httpstatus, errorcode,
       count(*) AS requests,
       count(DISTINCT key) AS distinct_keys,
       count(DISTINCT requester) AS distinct_requesters,
       min(requesttimestamp AT TIME ZONE 'UTC') AS first_seen,
       max(requesttimestamp AT TIME ZONE 'UTC') AS last_seen
FROM access_logs
WHERE regexp_full_match(httpstatus, '[45][0-9][0-9]')
GROUP BY 1, 2, 3
