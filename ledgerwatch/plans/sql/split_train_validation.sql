-- Seeded hash split of the normal rows: about 20% held out for validation.
SELECT tx_id,
       CAST('0x' || substr(md5('42:' || CAST(tx_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.2 * 4294967296 AS is_validation
FROM payment_history WHERE isFraud = 0
