SELECT id, version_no, event_name, payload,
       event_timestamp AS valid_from,
       lead(event_timestamp) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       is_deleted,
       valid_to IS NULL AND NOT is_deleted AS is_current
FROM numbered_changes
WHERE NOT is_repeat
