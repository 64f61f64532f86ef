-- Each id's latest row of the snapshot.
SELECT * REPLACE (make_timestamp(epoch_us(event_date)) AS event_date)
FROM silver_snapshot
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY id)
