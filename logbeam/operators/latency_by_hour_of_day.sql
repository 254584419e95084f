-- Mean and worst latency per operation and UTC hour of day.
SELECT operation, requesthour,
       count(*) AS requests,
       avg(totaltime) AS mean_totaltime,
       avg(turnaroundtime) AS mean_turnaroundtime,
       max(totaltime) AS max_totaltime,
       max(turnaroundtime) AS max_turnaroundtime
FROM access_logs
WHERE requesttimestamp IS NOT NULL
GROUP BY 1, 2
