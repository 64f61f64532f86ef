WITH pairs AS (
    SELECT id,
           if(kept.id IS NULL, copied.client_id, kept.client_id) AS client_id,
           if(kept.id IS NULL, copied.event_id, kept.event_id) AS event_id,
           CASE WHEN kept.id IS NULL THEN 'only_in_silver'
                WHEN copied.id IS NOT NULL THEN 'differs'
                WHEN epoch_us(created) > (SELECT max(event_timestamp) * 1000 FROM silver_snapshot)
                    THEN 'not_yet_in_silver'
                ELSE 'missing_in_silver' END AS finding,
           CASE WHEN kept.id = copied.id THEN concat_ws(
               ',',
               if(kept.client_id = copied.client_id, NULL, 'client_id'),
               if(kept.event_id = copied.event_id, NULL, 'event_id'),
               if(kept.event_type = copied.event_type, NULL, 'event_type'),
               if(kept.payload = copied.payload, NULL, 'payload')) END AS differing
    FROM dated_events AS kept FULL JOIN current_silver AS copied USING (id)
)
SELECT * FROM pairs WHERE differing IS DISTINCT FROM ''
