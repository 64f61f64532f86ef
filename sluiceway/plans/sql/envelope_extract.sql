SELECT message_id, client_id, event_id, event_type, client_id || '#' || event_id AS id, payload,
       sent_at
FROM flat_messages
