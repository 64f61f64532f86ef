SELECT client_id, event_id,
       client_id || '#' || event_id AS id,
       count(*) OVER (PARTITION BY client_id || '#' || event_id) AS keys_sharing,
       bool_or(is_stored) AS in_store,
       bool_or(NOT is_stored) AS in_queue
FROM (SELECT client_id, event_id, true AS is_stored FROM stored_events
      UNION ALL
      SELECT client_id, event_id, false FROM flat_messages WHERE event_id != '')
GROUP BY client_id, event_id
QUALIFY keys_sharing > 1
