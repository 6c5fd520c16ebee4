-- Precision-recall curve of the stand-in fraud score by descending distinct score, with average precision.
WITH s AS (
  SELECT is_fraud AS y, amount / (amount + 1000.0) AS p
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
),
c AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY p),
w AS (
  SELECT p, pos, sum(pos) OVER o AS tp, sum(neg) OVER o AS fp, sum(pos) OVER () AS total
  FROM c WINDOW o AS (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
  SELECT p AS threshold, tp / (tp + fp)::DOUBLE AS precision, CASE WHEN total > 0 THEN tp / total::DOUBLE END AS recall,
         CASE WHEN total > 0 THEN pos / total::DOUBLE END AS drecall
  FROM w
)
SELECT threshold, precision, recall, (SELECT sum(drecall * precision) FROM curve) AS average_precision FROM curve
