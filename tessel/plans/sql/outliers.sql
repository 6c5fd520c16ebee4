-- Amounts with absolute z-score above 3 or beyond 1.5 interquartile ranges of the quartiles.
WITH t AS (SELECT txn_id, amount FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL),
s AS (SELECT avg(amount) AS m, stddev_pop(amount) AS sd, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM t)
SELECT txn_id, amount, CASE WHEN sd = 0 THEN 0.0 ELSE (amount - m) / sd END AS z,
       abs(CASE WHEN sd = 0 THEN 0.0 ELSE (amount - m) / sd END) > 3 AS z_outlier,
       amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1) AS iqr_outlier
FROM t CROSS JOIN s
