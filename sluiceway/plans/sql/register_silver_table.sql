SELECT year(event_date)::INTEGER AS year,
       month(event_date)::INTEGER AS month,
       day(event_date)::INTEGER AS day,
       count(*) AS row_count,
       count(DISTINCT id) AS ids,
       min(event_timestamp) AS min_event_timestamp,
       max(event_timestamp) AS max_event_timestamp
FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_date)) AS event_date) FROM silver_snapshot)
GROUP BY ALL
