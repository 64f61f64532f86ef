WITH documents AS MATERIALIZED (
    SELECT DISTINCT entry_id, make_timestamp(epoch_us(logged_at)) AS logged_at, line_text
    FROM handler_logs
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
),
members AS (
    SELECT entry_id, logged_at, key, type, value ->> '$' AS text
    FROM documents, json_each(line_text)
    QUALIFY id = max(id) OVER (PARTITION BY entry_id, key)
),
records AS (
    SELECT entry_id, logged_at,
           map_from_entries(list((key, text)) FILTER (type = 'VARCHAR')) AS strings,
           coalesce(list(key) FILTER (type = 'BOOLEAN' AND text = 'true'), []) AS flags,
           max(try_cast(text AS BIGINT)) FILTER (key = 'duration_ms' AND type = 'UBIGINT')
               AS duration_ms
    FROM members
    GROUP BY ALL
)
SELECT entry_id, logged_at,
       strings['message_id'] AS message_id,
       coalesce(strings['client_id'], '') AS client_id,
       coalesce(strings['event_id'], '') AS event_id,
       coalesce(strings['event_type'], '') AS event_type,
       coalesce(strings['status'], '') AS status,
       strings['processing_decision'] AS decision,
       strings['error'] AS error,
       duration_ms,
       list_contains(flags, 'is_idempotency_error') AS is_duplicate,
       list_contains(flags, 'is_retryable') AS is_retryable,
       list_contains(flags, 'sent_to_dlq') AS sent_to_dlq,
       strings['error_sending_to_dlq'] IS NOT NULL AS dlq_send_failed
FROM records
WHERE strings['msg'] = 'message processed'
