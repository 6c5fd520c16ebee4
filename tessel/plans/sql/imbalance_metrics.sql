-- MCC, F2, specificity and error rates of the stand-in decision amount / (amount + 1000) > 0.5.
WITH s AS (
  SELECT is_fraud AS y, (amount / (amount + 1000.0) > 0.5)::INT AS d
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
),
c AS (
  SELECT count(*) FILTER (WHERE y = 1 AND d = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND d = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE y = 0 AND d = 0)::DOUBLE AS tn, count(*) FILTER (WHERE y = 1 AND d = 0)::DOUBLE AS fn FROM s
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc,
         sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) AS root FROM c
)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       CASE WHEN root = 0 THEN 0.0 ELSE (tp * tn - fp * fn) / root END AS mcc,
       CASE WHEN 4 * pr + rc = 0 THEN 0.0 ELSE 5 * pr * rc / (4 * pr + rc) END AS f2,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
       CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr
FROM m
