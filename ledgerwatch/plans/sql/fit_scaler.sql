-- Mean and population deviation of each feature over the training side of the normal, complete rows.
WITH train AS (
  SELECT * FROM payment_history
  WHERE isFraud = 0
    AND amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND oldbalanceDest IS NOT NULL
    AND NOT isnan(oldbalanceDest) AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
    AND CAST('0x' || substr(md5('42:' || CAST(tx_id AS VARCHAR)), 1, 8) AS BIGINT) >= 0.2 * 4294967296
), vocab AS (
  SELECT type, CAST(5 + row_number() OVER (ORDER BY type) AS INTEGER) AS feature_index
  FROM (SELECT DISTINCT type FROM payment_history WHERE type IS NOT NULL)
), stats AS (
  SELECT 'amount' AS feature_name, 1 AS feature_index, avg(amount) AS m, stddev_pop(amount) AS s FROM train
  UNION ALL SELECT 'oldbalanceOrg', 2, avg(oldbalanceOrg), stddev_pop(oldbalanceOrg) FROM train
  UNION ALL SELECT 'newbalanceOrig', 3, avg(newbalanceOrig), stddev_pop(newbalanceOrig) FROM train
  UNION ALL SELECT 'oldbalanceDest', 4, avg(oldbalanceDest), stddev_pop(oldbalanceDest) FROM train
  UNION ALL SELECT 'newbalanceDest', 5, avg(newbalanceDest), stddev_pop(newbalanceDest) FROM train
  UNION ALL
  SELECT 'type_' || v.type, v.feature_index,
         avg(CASE WHEN t.type = v.type THEN 1.0 ELSE 0.0 END),
         stddev_pop(CASE WHEN t.type = v.type THEN 1.0 ELSE 0.0 END)
  FROM vocab v CROSS JOIN train t GROUP BY v.type, v.feature_index
)
SELECT feature_name, CAST(feature_index AS INTEGER) AS feature_index, coalesce(m, 0.0) AS mean,
       CASE WHEN s IS NULL OR s = 0 THEN 1.0 ELSE s END AS scale
FROM stats
