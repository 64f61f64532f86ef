SELECT log_day, event_type, status, records, timed, mean_ms,
       durations[(timed * 50 + 99) // 100] AS p50_ms,
       durations[(timed * 95 + 99) // 100] AS p95_ms,
       durations[(timed * 99 + 99) // 100] AS p99_ms,
       durations[timed] AS max_ms
FROM (SELECT logged_at::DATE AS log_day, event_type, status,
             count(*) AS records,
             count(duration_ms) AS timed,
             avg(duration_ms) AS mean_ms,
             list(duration_ms ORDER BY duration_ms NULLS LAST) AS durations
      FROM parse_audit_logs
      GROUP BY ALL)
