-- The ten most requested keys of each date, ties kept.
SELECT requestdate, key, requests, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT requestdate, key, requests,
           rank() OVER (PARTITION BY requestdate ORDER BY requests DESC) AS rank
    FROM (
        SELECT requestdate, key, count(*) AS requests
        FROM access_logs
        WHERE requestdate IS NOT NULL
        GROUP BY 1, 2
    )
)
WHERE rank <= 10
