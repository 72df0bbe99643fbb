-- Distinct non-null transaction types in code-point order, with counts and feature positions.
SELECT type, count(*) AS rows, 'type_' || type AS feature_name,
       CAST(5 + row_number() OVER (ORDER BY type) AS INTEGER) AS feature_index
FROM payment_history WHERE type IS NOT NULL GROUP BY type
