-- Distinct first key segments.
SELECT DISTINCT string_split(key, '/')[1] AS db_system FROM access_logs
