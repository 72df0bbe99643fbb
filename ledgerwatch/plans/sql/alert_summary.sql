-- Count and total amount (NaN skipped, 0 when none) of the 100 newest alert-log rows.
SELECT count(*) AS alert_count,
       coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS total_amount
FROM (SELECT * FROM fraud_log ORDER BY id DESC LIMIT 100)
