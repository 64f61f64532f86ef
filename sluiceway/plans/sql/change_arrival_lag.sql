WITH lags AS (
    SELECT arrived_at::DATE AS arrival_date,
           epoch_ms(event_timestamp)::DATE AS own_day,
           epoch_us(arrived_at) // 1000 - event_timestamp AS lag_ms
    FROM feed_records
    WHERE NOT is_repeat
)
SELECT arrival_date,
       count(*) AS records,
       count(*) FILTER (own_day < arrival_date) AS late_records,
       count(DISTINCT own_day) FILTER (own_day < arrival_date) AS older_days,
       list(lag_ms ORDER BY lag_ms)[(count(*) * 50 + 99) // 100] AS p50_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(count(*) * 99 + 99) // 100] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY arrival_date
