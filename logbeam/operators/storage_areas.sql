-- Distinct storage area, zone, database and area outside the config zone.
SELECT DISTINCT storage_area, zone, database, database_area
FROM (
    SELECT string_split(key, '/')[1] AS storage_area,
           string_split(key, '/')[2] AS zone,
           string_split(key, '/')[3] AS database,
           string_split(key, '/')[4] AS database_area
    FROM access_logs
)
WHERE zone IS NOT NULL AND zone NOT IN ('config')
