SELECT event_date::DATE AS event_day,
       coalesce(event_type, '') AS event_type,
       count(*) AS event_count,
       count(DISTINCT client_id) AS client_count,
       count(*) FILTER (event_name = 'MODIFY') AS modified,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM current_silver
GROUP BY ALL
