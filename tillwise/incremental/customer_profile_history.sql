WITH states AS (
    SELECT customer_id, country, segment, changed_at
    FROM (FROM shop_customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), openings AS (
    FROM states
    WINDOW edits AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER edits = 1
         OR country IS DISTINCT FROM lag(country) OVER edits
         OR segment IS DISTINCT FROM lag(segment) OVER edits
)
SELECT customer_id, row_number() OVER versions::INTEGER AS version, country, segment, changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
