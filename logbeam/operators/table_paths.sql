-- Distinct five-level paths on two dates, table names shorter than 50 characters.
SELECT DISTINCT db_system, db_zone, db_source_system, db_folder, db_table,
       CAST(length(db_table) AS INTEGER) AS length
FROM (
    SELECT coalesce(string_split(key, '/')[1], '') AS db_system,
           coalesce(string_split(key, '/')[2], '') AS db_zone,
           coalesce(string_split(key, '/')[3], '') AS db_source_system,
           coalesce(string_split(key, '/')[4], '') AS db_folder,
           coalesce(string_split(key, '/')[5], '') AS db_table
    FROM access_logs
    WHERE requestdate IN (DATE '2026-10-30', DATE '2026-10-31')
)
WHERE length(db_table) < 50
