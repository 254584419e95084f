-- Size and latency of object reads per key.
SELECT key,
       avg(objectsize) AS avg_objectsize,
       avg(turnaroundtime) AS avg_turnaroundtime,
       min(turnaroundtime) AS min_turnaroundtime,
       max(turnaroundtime) AS max_turnaroundtime
FROM access_logs
WHERE operation = 'REST.GET.OBJECT'
GROUP BY key
