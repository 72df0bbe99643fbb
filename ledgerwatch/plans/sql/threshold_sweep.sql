-- Rows with a score, rows flagged and flagged fraud rows at each threshold.
WITH scored AS ({scored_history}), t(threshold) AS (VALUES (0.05::DOUBLE), (0.1::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE), (3.0::DOUBLE))
SELECT t.threshold,
       count(s.anomaly_score) FILTER (WHERE NOT isnan(s.anomaly_score)) AS rows_scored,
       count(*) FILTER (WHERE s.anomaly_score > t.threshold AND NOT isnan(s.anomaly_score)) AS flagged,
       count(*) FILTER (WHERE s.anomaly_score > t.threshold AND NOT isnan(s.anomaly_score) AND s.isFraud = 1) AS flagged_fraud
FROM t CROSS JOIN scored s GROUP BY t.threshold
