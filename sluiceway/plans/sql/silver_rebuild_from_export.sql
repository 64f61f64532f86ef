WITH candidates AS (
    SELECT *, 'change' AS origin
    FROM last_changes
    WHERE event_timestamp >= epoch_ms(TIMESTAMP '2025-01-07')
    UNION ALL BY NAME
    SELECT *, 'export' AS origin, 'INSERT' AS event_name, false AS is_deleted,
           epoch_us(created) // 1000 AS event_timestamp
    FROM dated_events
    WHERE created IS NOT NULL
)
SELECT id, client_id, event_id, payload, event_type, event_name, event_timestamp, origin,
       year(epoch_ms(event_timestamp))::INTEGER AS year,
       month(epoch_ms(event_timestamp))::INTEGER AS month,
       day(epoch_ms(event_timestamp))::INTEGER AS day
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY origin, event_timestamp DESC, event_id DESC, client_id DESC) = 1
    AND NOT is_deleted
