WITH resends AS (
    SELECT sender_id,
           (epoch_us(sent_at) - epoch_us(first_value(sent_at) OVER sends)) // 1000 AS delay_ms,
           payload != first_value(payload) OVER sends AS is_changed
    FROM flat_messages
    WHERE event_id != ''
    WINDOW sends AS (PARTITION BY client_id, event_id ORDER BY sent_at, message_id)
    QUALIFY row_number() OVER sends > 1
)
SELECT sender_id,
       CASE WHEN delay_ms < 1000 THEN 'second'
            WHEN delay_ms < 60000 THEN 'minute'
            WHEN delay_ms < 3600000 THEN 'hour'
            WHEN delay_ms < 86400000 THEN 'day'
            ELSE 'longer' END AS "within",
       count(*) AS resends,
       count(*) FILTER (is_changed) AS changed,
       max(delay_ms) AS max_delay_ms
FROM resends
GROUP BY ALL
