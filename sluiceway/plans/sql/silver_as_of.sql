SELECT id, client_id, event_id, changes.payload, event_type, changes.event_name, event_timestamp,
       valid_to AS next_change_timestamp
FROM numbered_changes AS changes JOIN event_version_history USING (id, version_no)
WHERE NOT is_repeat
  AND NOT changes.is_deleted
  AND valid_from <= epoch_ms(TIMESTAMP '2025-02-01')
  AND coalesce(valid_to > epoch_ms(TIMESTAMP '2025-02-01'), true)
