-- Every record of one request ID.
SELECT requestid, requestdatetime, key, objectsize, useragent, referrer
FROM access_logs
WHERE requestid = '7500E2533DD54915'
