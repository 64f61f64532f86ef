WITH holders AS (
    SELECT DISTINCT customer_id, account_id FROM silver_fields WHERE event_type = 'ACCOUNT_CREATED'
),
customers AS (
    SELECT customer_id,
           count(DISTINCT account_id) FILTER (event_type = 'ACCOUNT_CREATED') AS accounts,
           count(*) FILTER (event_type != 'ACCOUNT_CREATED') AS analyses,
           last(try_cast(numbers['risk_score'] AS DOUBLE) ORDER BY event_timestamp, id)
               FILTER (event_type != 'ACCOUNT_CREATED') AS score
    FROM silver_fields
    WHERE event_type IN ('ACCOUNT_CREATED', 'CREDIT_ANALYSIS_APPROVED') AND customer_id IS NOT NULL
    GROUP BY customer_id
),
carded AS (
    SELECT holders.customer_id, count(DISTINCT strings['card_id']) AS cards
    FROM holders JOIN silver_fields USING (account_id)
    WHERE event_type = 'CARD_ISSUED'
    GROUP BY ALL
),
paying AS (
    SELECT customer_id,
           count(*) AS transaction_count,
           sum(if(transaction_type = 'CREDIT', amount_cents, -amount_cents)) AS net_cents
    FROM holders JOIN typed_transactions USING (account_id)
    WHERE is_first
    GROUP BY customer_id
)
SELECT customer_id, accounts,
       coalesce(cards, 0) AS cards,
       coalesce(transaction_count, 0) AS transaction_count,
       coalesce(net_cents, 0)::BIGINT AS net_cents,
       analyses,
       CASE WHEN score BETWEEN 0 AND 1000 AND score = floor(score) THEN score::INTEGER END
           AS risk_score
FROM customers LEFT JOIN carded USING (customer_id) LEFT JOIN paying USING (customer_id)
