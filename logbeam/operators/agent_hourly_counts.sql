-- Hourly request counts of one user agent on two dates, in time order.
SELECT requestdate, requesthour, count(*) AS request_count
FROM access_logs
WHERE useragent = '"lakeloader/4.2 (linux; x86_64)"'
  AND requestdate IN (DATE '2026-10-30', DATE '2026-10-31')
GROUP BY 1, 2
ORDER BY 1, 2
