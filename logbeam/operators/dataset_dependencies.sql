WITH used AS (
  SELECT requester, requestid, operation, requesttimestamp AS at, array_to_string(string_split(key, '/')[:5], '/') AS dataset
  FROM access_logs
  WHERE regexp_full_match(httpstatus, '2[0-9][0-9]') AND requesttimestamp IS NOT NULL
    AND requester NOT IN ('-', '') AND len(string_split(key, '/')) > 5
), writes AS (
  SELECT * FROM used WHERE operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD')
), totals AS (
  SELECT dataset, count(DISTINCT requestid) AS n FROM writes GROUP BY dataset
)
SELECT r.dataset AS source_dataset, w.dataset AS target_dataset, count(DISTINCT w.requestid) AS writes,
       count(DISTINCT w.requestid) / any_value(t.n) AS share, count(DISTINCT w.requester) AS requesters,
       min(w.at) AS first_seen, max(w.at) AS last_seen
FROM writes w
JOIN used r ON r.operation = 'REST.GET.OBJECT' AND r.requester = w.requester AND r.dataset <> w.dataset
  AND w.at BETWEEN r.at AND r.at + INTERVAL 3600 SECOND
JOIN totals t ON t.dataset = w.dataset
GROUP BY r.dataset, w.dataset
