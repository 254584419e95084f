-- The ten principals with the most bytes sent, ties kept.
SELECT requester, bytes_sent, requests, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT requester, bytes_sent, requests,
           rank() OVER (ORDER BY bytes_sent DESC) AS rank
    FROM (
        SELECT requester, CAST(coalesce(sum(bytessent), 0) AS BIGINT) AS bytes_sent, count(*) AS requests
        FROM access_logs
        GROUP BY 1
    )
)
WHERE rank <= 10
