SELECT id, client_id, event_id, payload, event_type, event_name, event_timestamp,
       year(epoch_ms(event_timestamp))::INTEGER AS year,
       month(epoch_ms(event_timestamp))::INTEGER AS month,
       day(epoch_ms(event_timestamp))::INTEGER AS day
FROM last_changes
WHERE NOT is_deleted
