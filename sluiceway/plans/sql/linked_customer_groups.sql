WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT customer_id, account_id
    FROM silver_fields
    WHERE event_type = 'ACCOUNT_CREATED' AND customer_id IS NOT NULL AND account_id IS NOT NULL
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT partner.customer_id, origin
    FROM reached
    JOIN links USING (customer_id)
    JOIN links AS partner ON partner.account_id = links.account_id
    WHERE origin < partner.customer_id
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id),
sizes AS (
    SELECT group_id,
           count(DISTINCT customer_id) AS group_customers,
           count(DISTINCT account_id) AS group_accounts
    FROM members JOIN links USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, group_customers, group_accounts
FROM members JOIN sizes USING (group_id)
