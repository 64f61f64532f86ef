-- Each queue message once, with its routing fields.
SELECT DISTINCT
    message_id,
    sender_id,
    make_timestamp(epoch_us(sent_at)) AS sent_at,
    coalesce(attributes['client_id'].string_value, '') AS client_id,
    coalesce(attributes['event_id'].string_value, '') AS event_id,
    coalesce(attributes['event_type'].string_value, '') AS event_type,
    trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS payload
FROM queue_messages
