WITH typed AS (
    SELECT id,
           coalesce(client_id, '') AS client_id,
           strings['transaction_id'] AS transaction_id,
           account_id,
           strings['transaction_type'] AS transaction_type,
           strings['method'] AS method,
           CASE WHEN abs(try_cast(numbers['amount'] AS DOUBLE)) < 1e12
                THEN round(numbers['amount']::DECIMAL(35, 20) * 100)::BIGINT END AS amount_cents,
           CASE WHEN regexp_full_match(
                    strings['timestamp'],
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?'
                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN make_timestamp(epoch_us(try_cast(
                    regexp_replace(strings['timestamp'], '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)))
           END AS occurred_at
    FROM silver_fields
    WHERE event_type = 'TRANSACTION_AUTHORIZED'
)
SELECT *,
       row_number() OVER (PARTITION BY client_id, transaction_id ORDER BY occurred_at, id) = 1
           AS is_first
FROM typed
WHERE COLUMNS(*) IS NOT NULL AND transaction_type IN ('CREDIT', 'DEBIT')
