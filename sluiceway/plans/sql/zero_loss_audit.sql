WITH dead AS (
    SELECT DISTINCT attributes['client_id'].string_value AS client_id,
                    attributes['event_id'].string_value AS event_id,
                    true AS is_dead
    FROM dead_letter_messages
)
SELECT client_id, event_id,
       if(bool_or(decision = 'ACK'), 'acked_not_stored', 'unaccounted') AS finding,
       count(*) AS records,
       max(logged_at) AS last_logged_at,
       last(decision ORDER BY logged_at, entry_id) AS last_decision
FROM parse_audit_logs
ANTI JOIN stored_events USING (client_id, event_id)
LEFT JOIN dead USING (client_id, event_id)
WHERE client_id != '' AND event_id != ''
GROUP BY client_id, event_id, is_dead
HAVING bool_or(decision = 'ACK') OR is_dead IS NULL
