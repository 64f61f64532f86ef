SELECT entry_id, acks.client_id, acks.event_id, logged_at,
       min(arrived_at) AS landed_at,
       epoch_us(landed_at) // 1000 - epoch_us(logged_at) // 1000 AS latency_ms
FROM parse_audit_logs AS acks
LEFT JOIN (SELECT * FROM feed_records WHERE event_name = 'INSERT') AS inserts
  ON acks.client_id = inserts.client_id
 AND acks.event_id = inserts.event_id
 AND event_timestamp * 1000 BETWEEN epoch_us(logged_at) - 60000000
                                AND epoch_us(logged_at) + 60000000
WHERE decision = 'ACK' AND NOT is_duplicate
GROUP BY entry_id, acks.client_id, acks.event_id, logged_at
