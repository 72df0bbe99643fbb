-- The alert log as stored.
SELECT * FROM fraud_log
