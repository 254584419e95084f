-- Daily requests, addresses, keys and errors per principal.
SELECT requester, requestdate,
       count(*) AS requests,
       count(DISTINCT remoteip) AS distinct_ips,
       count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE regexp_full_match(httpstatus, '[45][0-9][0-9]')) AS errors
FROM access_logs
GROUP BY 1, 2
