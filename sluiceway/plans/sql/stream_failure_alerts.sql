SELECT time_bucket(INTERVAL 15 MINUTES, logged_at) - to_minutes(earlier) AS window_start,
       count(*) AS records,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (decision = 'RETRY') AS retries,
       max(duration_ms) AS max_duration_ms,
       records >= 5 AND failed * 2 > records AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM parse_audit_logs)
GROUP BY window_start
