-- Per bucket: SigV2, no-TLS, TLS 1.2, anonymous, presigned and denied request counts.
SELECT bucket,
       count(*) AS requests,
       count(*) FILTER (WHERE sigv = 'SigV2') AS sigv2_requests,
       count(*) FILTER (WHERE tlsversion = '-') AS no_tls_requests,
       count(*) FILTER (WHERE tlsversion = 'TLSv1.2') AS tls12_requests,
       count(*) FILTER (WHERE requester = '-') AS anonymous_requests,
       count(*) FILTER (WHERE authtype = 'QueryString') AS presigned_requests,
       count(*) FILTER (WHERE httpstatus = '403') AS denied_requests
FROM access_logs
GROUP BY bucket
