-- The 100 alert-log rows with the highest id.
SELECT * FROM fraud_log ORDER BY id DESC LIMIT 100
