WITH openings AS (
    SELECT account_id, min(event_date) AS opened_at
    FROM silver_fields
    WHERE event_type = 'ACCOUNT_CREATED'
    GROUP BY account_id
),
accounts AS (
    SELECT opened_at,
           min(event_date) FILTER (event_type = 'CARD_ISSUED') AS first_card,
           max(event_date) FILTER (event_type = 'TRANSACTION_AUTHORIZED') AS last_transaction
    FROM openings JOIN silver_fields USING (account_id)
    WHERE event_date >= opened_at AND event_date < opened_at + INTERVAL 30 DAYS
    GROUP BY account_id, opened_at
)
SELECT date_trunc('week', opened_at)::DATE AS cohort_week,
       count(*) AS accounts,
       count(first_card) AS with_card,
       count(last_transaction) AS with_transaction,
       count(*) FILTER (last_transaction >= first_card) AS card_then_transaction
FROM accounts
GROUP BY ALL
