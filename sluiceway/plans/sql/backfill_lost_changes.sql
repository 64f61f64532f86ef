SELECT client_id, event_id, id, event_type, payload, created_at,
       'INSERT' AS event_name,
       epoch_us(created) // 1000 AS event_timestamp
FROM dated_events
WHERE epoch_us(created) >= (SELECT epoch_us(min(arrived_at)) FROM change_lines)
  AND epoch_us(created + INTERVAL 3 DAYS) <= (SELECT epoch_us(max(arrived_at)) FROM change_lines)
  AND NOT EXISTS (SELECT 1 FROM feed_records AS record
                  WHERE record.id = dated_events.id
                    AND record.event_timestamp >= epoch_us(created) // 1000)
