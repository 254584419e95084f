-- Size and latency statistics of object PUTs and GETs per zone (key segment 2).
SELECT string_split(key, '/')[2] AS zone,
       operation,
       avg(objectsize) AS avg_objectsize,
       avg(turnaroundtime) AS avg_turnaroundtime,
       min(turnaroundtime) AS min_turnaroundtime,
       max(turnaroundtime) AS max_turnaroundtime,
       var_samp(turnaroundtime) AS var_turnaroundtime,
       count(*) AS request_count
FROM access_logs
WHERE operation IN ('REST.PUT.OBJECT', 'REST.GET.OBJECT')
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
