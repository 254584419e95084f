WITH keys AS (
  SELECT bucket, key,
         max(CASE WHEN operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT', 'REST.POST.UPLOAD') THEN requesttimestamp END) AS written
  FROM access_logs
  WHERE regexp_full_match(httpstatus, '2[0-9][0-9]')
  GROUP BY ALL
), split_up AS (
  SELECT *, string_split(key, '/') AS parts FROM keys
), folders AS (
  SELECT bucket, written, parts[:-2] AS raw,
         list_transform(parts[:-2], lambda x: regexp_replace(x, '%(25)?3D', '=', 'gi')) AS plain
  FROM split_up
  WHERE len(parts) > 1 AND parts[-1] <> '' AND len(list_filter(parts, lambda x: x[1] IN ('_', '.'))) = 0
), flagged AS (
  SELECT *, list_transform(plain, lambda x: strpos(x, '=') > 1) AS part FROM folders
), started AS (
  SELECT *, coalesce(nullif(list_position(part, true), 0), len(part) + 1) AS first FROM flagged
), cut AS (
  SELECT *, first + coalesce(nullif(list_position(part[first:], false), 0), len(part) - first + 2) - 2 AS last FROM started
)
SELECT bucket,
       coalesce(array_to_string(raw[:first - 1], '/'), '') AS table_path,
       coalesce(array_to_string(list_transform(plain[first:last], lambda x: split_part(x, '=', 1)), '/'), '') AS partition_columns,
       count(DISTINCT CASE WHEN last >= first THEN array_to_string(plain[first:last], '/') END) AS partitions,
       count(*) AS files,
       max(written) AS last_written
FROM cut
GROUP BY ALL
