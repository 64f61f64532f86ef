SELECT event_day,
       count(*) AS rows_before,
       count(*) FILTER (is_stale) AS stale_rows,
       rows_before - stale_rows AS rows_after,
       CASE WHEN stale_rows = 0 THEN 'untouched'
            WHEN rows_after = 0 THEN 'dropped'
            ELSE 'rewritten' END AS treatment
FROM (SELECT make_timestamp(epoch_us(event_date))::DATE AS event_day,
             event_timestamp < max(event_timestamp) OVER (PARTITION BY id) AS is_stale
      FROM silver_snapshot)
GROUP BY event_day
