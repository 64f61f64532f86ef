SELECT message_id,
       count(*) AS attempts,
       min(logged_at) AS first_at,
       max(logged_at) AS last_at,
       string_agg(coalesce(decision, 'NONE'), '>' ORDER BY logged_at, entry_id) AS decisions,
       last(status ORDER BY logged_at, entry_id) AS last_status,
       last_status = 'SUCCESS' AND bool_or(status = 'FAILED') AS recovered,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM parse_audit_logs
WHERE message_id IS NOT NULL
GROUP BY message_id
