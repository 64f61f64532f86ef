SELECT id, client_id, event_id, payload, event_type, event_name, event_timestamp, origin,
       year(epoch_ms(event_timestamp))::INTEGER AS year,
       month(epoch_ms(event_timestamp))::INTEGER AS month,
       day(epoch_ms(event_timestamp))::INTEGER AS day
FROM (SELECT *, 'change' AS origin FROM last_changes
      UNION ALL BY NAME
      SELECT *, 'snapshot' AS origin, false AS is_deleted FROM current_silver)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_timestamp DESC, origin) = 1
    AND NOT is_deleted
