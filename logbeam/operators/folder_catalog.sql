-- Folder, partition and file nodes by full path, with keys and requests below them.
WITH per_key AS (
    SELECT key, string_split(key, '/') AS parts, count(*) AS n
    FROM access_logs WHERE key IS NOT NULL GROUP BY key
),
nodes AS (
    SELECT key, n, i,
           array_to_string(parts[1:i], '/') AS path,
           parts[i] AS name,
           CASE WHEN i > 1 THEN array_to_string(parts[1:i - 1], '/') END AS parent_path
    FROM per_key, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
)
SELECT path, name, CAST(i AS INTEGER) AS level,
       CASE WHEN contains(name, '.') THEN 'file'
            WHEN regexp_matches(name, '(?s).%25.') THEN 'partition'
            ELSE 'folder' END AS node_type,
       parent_path,
       count(*) AS keys_below,
       CAST(sum(n) AS BIGINT) AS requests
FROM nodes
GROUP BY path, name, i, parent_path
