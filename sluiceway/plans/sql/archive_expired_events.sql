SELECT client_id, event_id,
       if(created < TIMESTAMP '2025-01-07' - INTERVAL 60 DAYS, 'archive', 'store') AS kept_in,
       created::DATE AS created_day,
       event_type, payload
FROM dated_events
