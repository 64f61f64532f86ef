SELECT id, account_id, occurred_at,
       if(transaction_type = 'CREDIT', amount_cents, -amount_cents) AS signed_cents,
       (sum(signed_cents) OVER (PARTITION BY account_id ORDER BY occurred_at, id))::BIGINT
           AS balance_cents,
       (sum(if(transaction_type = 'DEBIT', amount_cents, 0)) OVER (
           PARTITION BY account_id ORDER BY epoch_us(occurred_at)
           RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW))::BIGINT AS debit_cents_24h
FROM typed_transactions
WHERE is_first
