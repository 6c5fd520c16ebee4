-- Area under the ROC curve of the stand-in fraud score, ties counting one half.
WITH s AS (
  SELECT is_fraud AS y, amount / (amount + 1000.0) AS p
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
),
c AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY p),
w AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT sum(pos) AS positives, sum(neg) AS negatives, sum(pos * (below + 0.5 * neg)) AS wins FROM w)
SELECT positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives * negatives > 0 THEN wins / (positives::DOUBLE * negatives) END AS auc
FROM a
