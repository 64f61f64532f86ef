SELECT occurred_at::DATE AS transaction_day,
       method,
       count(*) AS transaction_count,
       count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount_cents) FILTER (transaction_type = 'CREDIT'), 0)::BIGINT AS credit_cents,
       coalesce(sum(amount_cents) FILTER (transaction_type = 'DEBIT'), 0)::BIGINT AS debit_cents,
       credit_cents - debit_cents AS net_cents
FROM typed_transactions
WHERE is_first
GROUP BY ROLLUP (transaction_day, method)
