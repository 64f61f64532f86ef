SELECT client_id, transaction_id,
       count(*) AS event_count,
       min(id) FILTER (is_first) AS first_id,
       (sum(amount_cents) FILTER (NOT is_first))::BIGINT AS surplus_cents,
       count(DISTINCT (account_id, transaction_type, method, amount_cents, occurred_at)) > 1
           AS conflicting
FROM typed_transactions
GROUP BY client_id, transaction_id
HAVING count(*) > 1
