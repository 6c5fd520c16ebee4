-- Precision, recall, F1 and error rates of the stand-in score at thresholds 0.05 to 0.95; the best F1 marked.
WITH s AS (
  SELECT is_fraud AS y, amount / (amount + 1000.0) AS p
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
),
t AS (SELECT round(i * 0.05, 2)::DOUBLE AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT threshold,
         count(*) FILTER (WHERE p > threshold AND y = 1)::DOUBLE AS tp, count(*) FILTER (WHERE p > threshold AND y <> 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE p <= threshold AND y = 1)::DOUBLE AS fn, count(*) FILTER (WHERE p <= threshold AND y <> 1)::DOUBLE AS tn
  FROM t CROSS JOIN s GROUP BY threshold
),
m AS (
  SELECT threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr, CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr
  FROM c
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT threshold, precision, recall, f1, fpr, fnr,
       threshold = (SELECT threshold FROM f ORDER BY f1 DESC, threshold LIMIT 1) AS is_best
FROM f
