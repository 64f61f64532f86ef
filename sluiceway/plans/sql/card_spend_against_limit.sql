WITH owners AS (
    SELECT account_id, first(customer_id ORDER BY event_timestamp, id) AS customer_id
    FROM silver_fields
    WHERE event_type = 'ACCOUNT_CREATED' AND customer_id IS NOT NULL
    GROUP BY account_id
),
approvals AS (
    SELECT customer_id, event_timestamp, id AS approval_id, event_date AS approved_at,
           round(numbers['approved_limit']::DECIMAL(35, 20) * 100)::BIGINT AS limit_cents
    FROM silver_fields
    WHERE event_type = 'CREDIT_ANALYSIS_APPROVED'
      AND strings['product_type'] = 'CREDIT_CARD'
      AND abs(try_cast(numbers['approved_limit'] AS DOUBLE)) < 1e12
)
SELECT id, owners.customer_id, amount_cents, approved_at, limit_cents,
       amount_cents > limit_cents AS over_limit
FROM typed_transactions
LEFT JOIN owners USING (account_id)
LEFT JOIN approvals ON approvals.customer_id = owners.customer_id AND approved_at <= occurred_at
WHERE is_first AND transaction_type = 'DEBIT' AND method = 'CREDIT_CARD'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_timestamp DESC, approval_id DESC) = 1
