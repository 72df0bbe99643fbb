-- Confusion counts, precision and recall of the flag against the fraud label.
WITH scored AS ({scored_history}), c AS (
  SELECT count(*) FILTER (WHERE is_fraud_prediction AND isFraud = 1) AS tp,
         count(*) FILTER (WHERE is_fraud_prediction AND isFraud = 0) AS fp,
         count(*) FILTER (WHERE NOT is_fraud_prediction AND isFraud = 1) AS fn,
         count(*) FILTER (WHERE NOT is_fraud_prediction AND isFraud = 0) AS tn
  FROM scored WHERE isFraud IS NOT NULL
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS "precision",
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
