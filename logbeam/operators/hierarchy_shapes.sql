-- Node-type signatures per top-level segment.
WITH per_key AS (
    SELECT key, string_split(key, '/') AS parts, count(*) AS n
    FROM access_logs WHERE key IS NOT NULL GROUP BY key
)
SELECT parts[1] AS top,
       array_to_string(list_transform(parts, lambda x: CASE WHEN contains(x, '.') THEN 'file'
                                                      WHEN regexp_matches(x, '(?s).%25.') THEN 'partition'
                                                      ELSE 'folder' END), '/') AS signature,
       CAST(len(parts) AS INTEGER) AS depth,
       count(*) AS distinct_keys,
       CAST(sum(n) AS BIGINT) AS requests
FROM per_key
GROUP BY 1, 2, 3
