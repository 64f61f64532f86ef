SELECT later.id, later.version_no,
       CASE WHEN later.event_name = 'INSERT' AND earlier.event_name IN ('INSERT', 'MODIFY')
                THEN 'insert_over_live'
            WHEN later.event_name IN ('MODIFY', 'REMOVE') AND earlier.event_name = 'REMOVE'
                THEN 'change_after_remove'
            WHEN later.old_payload != earlier.payload THEN 'old_image_mismatch' END AS issue,
       later.event_name,
       earlier.event_name AS previous_event_name,
       later.event_timestamp
FROM numbered_changes AS later
JOIN numbered_changes AS earlier
  ON later.id = earlier.id AND later.version_no = earlier.version_no + 1
WHERE NOT later.is_repeat AND NOT earlier.is_repeat AND issue IS NOT NULL
