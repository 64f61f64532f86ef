WITH sized AS (
    SELECT client_id,
           strlen(id || client_id || event_id || event_type || payload || created_at) AS bytes,
           date_trunc('minute', created) AS written_in,
           count(created) OVER (PARTITION BY client_id, date_trunc('minute', created)) AS crowd
    FROM dated_events
)
SELECT client_id,
       count(*) AS event_count,
       sum(bytes)::BIGINT AS stored_bytes,
       max(bytes) AS largest_event_bytes,
       first(written_in ORDER BY crowd DESC, written_in) AS peak_minute,
       max(crowd) AS peak_events
FROM sized
GROUP BY client_id
