-- One UTC date's requests by Brisbane local date and hour, status, client and request line.
SELECT CAST(timezone('Australia/Brisbane', requesttimestamp) AS DATE) AS local_date,
       CAST(hour(timezone('Australia/Brisbane', requesttimestamp)) AS INTEGER) AS local_hour,
       httpstatus,
       useragent,
       request,
       count(*) AS event_count
FROM access_logs
WHERE requestdate = DATE '2026-10-30'
GROUP BY 1, 2, 3, 4, 5
