-- Mean score of the held-out normal rows whose money fields are all present.
WITH scored AS ({scored_history}), held AS (
  SELECT * FROM scored
  WHERE isFraud = 0 AND anomaly_score IS NOT NULL
    AND CAST('0x' || substr(md5('42:' || CAST(tx_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.2 * 4294967296
)
SELECT (SELECT version FROM model_versions ORDER BY trained_at DESC, version DESC LIMIT 1) AS version,
       count(*) AS validation_rows, avg(anomaly_score) AS validation_loss
FROM held
