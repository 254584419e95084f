-- Client and server error counts and share per prefix, date and hour.
SELECT regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
       requestdate, requesthour,
       count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(httpstatus, '4[0-9][0-9]')) AS client_errors,
       count(*) FILTER (WHERE regexp_full_match(httpstatus, '5[0-9][0-9]')) AS server_errors,
       (count(*) FILTER (WHERE regexp_full_match(httpstatus, '4[0-9][0-9]'))
        + count(*) FILTER (WHERE regexp_full_match(httpstatus, '5[0-9][0-9]'))) / count(*) AS error_share
FROM access_logs
GROUP BY 1, 2, 3
