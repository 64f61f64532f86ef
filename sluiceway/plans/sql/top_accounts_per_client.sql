WITH accounts AS (
    SELECT client_id, date_trunc('month', occurred_at)::DATE AS month_start, account_id,
           sum(amount_cents)::BIGINT AS debit_cents,
           count(*) AS debits
    FROM typed_transactions
    WHERE is_first AND transaction_type = 'DEBIT'
    GROUP BY ALL
)
SELECT client_id, month_start,
       (row_number() OVER (
           PARTITION BY client_id, month_start ORDER BY debit_cents DESC, account_id))::INTEGER
           AS place,
       account_id, debit_cents, debits,
       (sum(debit_cents) OVER (PARTITION BY client_id, month_start))::BIGINT AS client_debit_cents
FROM accounts
QUALIFY place <= 3
