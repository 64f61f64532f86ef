-- Current rows with an object payload, and its string and number members as maps of text.
WITH objects AS MATERIALIZED (
    SELECT *
    FROM current_silver
    -- DuckDB also takes NaN, Infinity and trailing commas for JSON.
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
      AND NOT regexp_matches(
          regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
members AS (
    SELECT objects.id, member.key, member.type, member.value ->> '$' AS text
    FROM objects, json_each(objects.payload) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY objects.id, member.key)
),
maps AS (
    SELECT id,
           map_from_entries(list((key, text)) FILTER (type = 'VARCHAR')) AS strings,
           map_from_entries(list((key, text)) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
               AS numbers
    FROM members
    GROUP BY id
)
SELECT *, strings['account_id'] AS account_id, strings['customer_id'] AS customer_id
FROM objects LEFT JOIN maps USING (id)
