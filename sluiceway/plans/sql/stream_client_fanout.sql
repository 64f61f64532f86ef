SELECT coalesce(client_id, old_client_id, '') AS client_id,
       count(*) AS delivered,
       count(*) FILTER (event_name = 'INSERT') AS inserts,
       count(*) FILTER (event_name = 'MODIFY') AS modifies,
       count(*) FILTER (event_name = 'REMOVE') AS removes,
       max(event_timestamp) AS last_event_timestamp
FROM feed_records
WHERE NOT is_repeat
GROUP BY ALL
