-- Distinct keys of the curated zone.
SELECT DISTINCT key FROM access_logs WHERE string_split(key, '/')[2] = 'curated'
