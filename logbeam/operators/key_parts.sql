-- Prefix, file and depth of every distinct key.
SELECT key,
       prefix,
       CAST(length(prefix) AS INTEGER) AS stop_pos,
       file,
       CAST(length(file) AS INTEGER) AS file_length,
       CASE WHEN contains(key, '/') AND file <> '' THEN '/' || file ELSE '' END AS slash_file,
       CAST(len(string_split(key, '/')) AS INTEGER) AS depth
FROM (
    SELECT key,
           regexp_extract(key, '(?s)^(.*/)', 1) AS prefix,
           string_split(key, '/')[-1] AS file
    FROM (SELECT DISTINCT key FROM access_logs)
)
