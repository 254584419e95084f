-- Distinct names above a leaf.
WITH k AS (
    SELECT key, string_split(key, '/') AS parts FROM (SELECT DISTINCT key FROM access_logs WHERE key IS NOT NULL)
),
edges AS (
    SELECT key,
           CAST(i AS INTEGER) AS level,
           CAST(len(parts) AS INTEGER) AS depth,
           parts[len(parts)] AS file,
           CASE WHEN i > 1 THEN parts[i - 1] END AS parent,
           parts[i] AS object,
           CASE WHEN contains(parts[i], '.') THEN 'file'
                WHEN regexp_matches(parts[i], '(?s).%25.') THEN 'partition'
                ELSE 'folder' END AS type
    FROM k, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
),
rels AS (SELECT DISTINCT parent, object, type FROM edges)
SELECT DISTINCT object AS folder FROM edges WHERE level < depth
