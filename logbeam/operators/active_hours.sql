-- Distinct UTC hours with requests.
SELECT DISTINCT requesthour FROM access_logs
