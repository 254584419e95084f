-- The first five '/'-separated segments of every distinct key.
SELECT key,
       string_split(key, '/')[1] AS level_1,
       string_split(key, '/')[2] AS level_2,
       string_split(key, '/')[3] AS level_3,
       string_split(key, '/')[4] AS level_4,
       string_split(key, '/')[5] AS level_5
FROM (SELECT DISTINCT key FROM access_logs)
