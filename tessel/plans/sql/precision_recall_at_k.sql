-- Frauds among the top 100 transactions by the stand-in score, ties by smaller txn_id.
WITH s AS (
  SELECT txn_id, is_fraud AS y, amount / (amount + 1000.0) AS p
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
),
top AS (SELECT * FROM s ORDER BY p DESC, txn_id LIMIT 100),
h AS (SELECT count(*) AS k, count(*) FILTER (WHERE y = 1) AS hits FROM top),
f AS (SELECT count(*) FILTER (WHERE y = 1) AS frauds FROM s)
SELECT k::BIGINT AS k, hits::BIGINT AS hits, CASE WHEN k > 0 THEN hits / k::DOUBLE END AS precision_at_k,
       CASE WHEN frauds > 0 THEN hits / frauds::DOUBLE END AS recall_at_k
FROM h CROSS JOIN f
