-- Every payment_history row scored with the newest stored detector version:
-- features in the version's order, standard scaling, the five layers, mean
-- squared reconstruction error, and the flag at threshold 0.05.
WITH version AS (
  SELECT * FROM model_versions ORDER BY trained_at DESC, version DESC LIMIT 1
), model AS (
  SELECT v.version, v.feature_names AS fn, v.scaler_mean AS mu, v.scaler_scale AS sc,
         len(v.feature_names) AS d,
         any_value(l.weights) FILTER (WHERE l.layer = 0) AS w0,
         any_value(l.bias) FILTER (WHERE l.layer = 0) AS b0,
         any_value(l.n_out) FILTER (WHERE l.layer = 0) AS o0,
         any_value(l.gamma) FILTER (WHERE l.layer = 1) AS g1,
         any_value(l.beta) FILTER (WHERE l.layer = 1) AS be1,
         any_value(l.moving_mean) FILTER (WHERE l.layer = 1) AS mm1,
         any_value(l.moving_variance) FILTER (WHERE l.layer = 1) AS mv1,
         any_value(l.epsilon) FILTER (WHERE l.layer = 1) AS e1,
         any_value(l.n_out) FILTER (WHERE l.layer = 1) AS o1,
         any_value(l.weights) FILTER (WHERE l.layer = 2) AS w2,
         any_value(l.bias) FILTER (WHERE l.layer = 2) AS b2,
         any_value(l.n_out) FILTER (WHERE l.layer = 2) AS o2,
         any_value(l.weights) FILTER (WHERE l.layer = 3) AS w3,
         any_value(l.bias) FILTER (WHERE l.layer = 3) AS b3,
         any_value(l.n_out) FILTER (WHERE l.layer = 3) AS o3,
         any_value(l.weights) FILTER (WHERE l.layer = 4) AS w4,
         any_value(l.bias) FILTER (WHERE l.layer = 4) AS b4,
         any_value(l.n_out) FILTER (WHERE l.layer = 4) AS o4
  FROM version v JOIN model_layers l ON l.version = v.version
  GROUP BY v.version, v.feature_names, v.scaler_mean, v.scaler_scale
), x AS (
  SELECT h.*, m.*,
         (h.amount IS NOT NULL AND NOT isnan(h.amount) AND h.oldbalanceOrg IS NOT NULL AND NOT isnan(h.oldbalanceOrg)
          AND h.newbalanceOrig IS NOT NULL AND NOT isnan(h.newbalanceOrig)
          AND h.oldbalanceDest IS NOT NULL AND NOT isnan(h.oldbalanceDest)
          AND h.newbalanceDest IS NOT NULL AND NOT isnan(h.newbalanceDest)) AS ok,
         list_transform(m.fn, lambda n: CASE
           WHEN n = 'amount' THEN h.amount
           WHEN n = 'oldbalanceOrg' THEN h.oldbalanceOrg
           WHEN n = 'newbalanceOrig' THEN h.newbalanceOrig
           WHEN n = 'oldbalanceDest' THEN h.oldbalanceDest
           WHEN n = 'newbalanceDest' THEN h.newbalanceDest
           WHEN starts_with(n, 'type_') AND h.type = substr(n, 6) THEN 1.0
           ELSE 0.0 END) AS xs
  FROM payment_history h CROSS JOIN model m
), z AS (
  SELECT *, list_transform(range(1, d + 1), lambda k: (xs[k] - mu[k]) / sc[k]) AS zs FROM x
), l0 AS (
  SELECT *, list_transform(range(0, o0), lambda j: tanh(list_sum(list_transform(range(0, d), lambda i: zs[i + 1] * w0[i * o0 + j + 1])) + b0[j + 1])) AS a0 FROM z
), l1 AS (
  SELECT *, list_transform(range(1, o1 + 1), lambda j: g1[j] * (a0[j] - mm1[j]) / sqrt(mv1[j] + e1) + be1[j]) AS a1 FROM l0
), l2 AS (
  SELECT *, list_transform(range(0, o2), lambda j: tanh(list_sum(list_transform(range(0, o1), lambda i: a1[i + 1] * w2[i * o2 + j + 1])) + b2[j + 1])) AS a2 FROM l1
), l3 AS (
  SELECT *, list_transform(range(0, o3), lambda j: tanh(list_sum(list_transform(range(0, o2), lambda i: a2[i + 1] * w3[i * o3 + j + 1])) + b3[j + 1])) AS a3 FROM l2
), l4 AS (
  SELECT *, list_transform(range(0, o4), lambda j: list_sum(list_transform(range(0, o3), lambda i: a3[i + 1] * w4[i * o4 + j + 1])) + b4[j + 1]) AS r FROM l3
)
SELECT tx_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, created_at,
       CASE WHEN ok THEN list_sum(list_transform(range(1, d + 1), lambda k: (zs[k] - r[k]) * (zs[k] - r[k]))) / d END
         AS anomaly_score,
       coalesce(ok AND list_sum(list_transform(range(1, d + 1), lambda k: (zs[k] - r[k]) * (zs[k] - r[k]))) / d > 0.05, false)
         AS is_fraud_prediction
FROM l4
