-- Precision, recall, F1 and support per via, with accuracy and macro and weighted averages.
WITH r AS (SELECT DISTINCT * FROM prediction_logs WHERE actual_via_chosen IS NOT NULL),
pairs AS (SELECT actual_via_chosen AS a, via_rank1 AS p, count(*) AS n FROM r GROUP BY 1, 2),
labels AS (SELECT a AS label FROM pairs UNION SELECT p FROM pairs),
per AS (
  SELECT l.label,
         coalesce((SELECT sum(n) FROM pairs WHERE a = l.label AND p = l.label), 0) AS tp,
         coalesce((SELECT sum(n) FROM pairs WHERE a = l.label), 0) AS support,
         coalesce((SELECT sum(n) FROM pairs WHERE p = l.label), 0) AS pred_n
  FROM labels l
),
m AS (
  SELECT label, support, tp, CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n::DOUBLE END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support::DOUBLE END AS recall FROM per
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) AS t FROM f)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE t / n::DOUBLE END, n::BIGINT FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM tot), sum(recall * support) / (SELECT n FROM tot),
                 sum(f1 * support) / (SELECT n FROM tot), (SELECT n FROM tot)::BIGINT FROM f
