SELECT account_id,
       count(*) FILTER (event_type = 'TRANSACTION_AUTHORIZED') AS transaction_events,
       count(*) FILTER (event_type = 'CARD_ISSUED') AS card_events,
       count(DISTINCT client_id) AS client_count,
       min(event_date) AS first_seen,
       max(event_date) AS last_seen
FROM silver_fields
WHERE account_id IS NOT NULL
  AND event_type IN ('ACCOUNT_CREATED', 'TRANSACTION_AUTHORIZED', 'CARD_ISSUED')
GROUP BY account_id
HAVING NOT bool_or(event_type = 'ACCOUNT_CREATED')
