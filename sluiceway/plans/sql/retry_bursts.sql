WITH retries AS (
    SELECT *,
           logged_at - lag(logged_at) OVER (PARTITION BY client_id ORDER BY logged_at) AS pause
    FROM parse_audit_logs
    WHERE decision = 'RETRY'
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 5 MINUTES)
               OVER (PARTITION BY client_id ORDER BY logged_at) AS burst
    FROM retries
)
SELECT client_id,
       min(logged_at) AS started_at,
       max(logged_at) AS ended_at,
       count(*) AS retries,
       count(DISTINCT message_id) AS messages,
       max(duration_ms) AS max_duration_ms
FROM numbered
GROUP BY client_id, burst
HAVING count(*) >= 3
