SELECT line_id, piece_no, change_id, id, client_id, event_id, payload, event_type, event_name,
       event_timestamp, has_image, is_repeat
FROM feed_records
