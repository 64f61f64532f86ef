WITH analyses AS (
    SELECT strings['product_type'] AS product_type,
           customer_id,
           try_cast(numbers['approved_limit'] AS DOUBLE) AS approved_limit,
           try_cast(numbers['risk_score'] AS DOUBLE) AS score
    FROM silver_fields
    WHERE event_type = 'CREDIT_ANALYSIS_APPROVED'
)
SELECT product_type,
       least(floor(score / 100) * 100, 900)::INTEGER AS band_start,
       count(*) AS analyses,
       count(DISTINCT customer_id) AS customers,
       sum(approved_limit) AS total_limit,
       avg(approved_limit) AS mean_limit,
       max(approved_limit) AS max_limit
FROM analyses
WHERE product_type IS NOT NULL AND customer_id IS NOT NULL AND abs(approved_limit) < 1e12
  AND score BETWEEN 0 AND 1000 AND score = floor(score)
GROUP BY ALL
