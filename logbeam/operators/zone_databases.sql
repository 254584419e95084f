-- Distinct databases and areas of the curated zone.
SELECT DISTINCT string_split(key, '/')[3] AS database,
       string_split(key, '/')[4] AS database_area
FROM access_logs
WHERE string_split(key, '/')[2] = 'curated'
