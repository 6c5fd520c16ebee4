-- Missing amount and age_days filled with the fit-row mean; missing city with the most frequent fit city.
WITH t AS (
  SELECT txn_id, txn_time, city, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         CASE WHEN isnan(age_days) THEN NULL ELSE age_days END AS age_days
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)
),
fit AS (SELECT * FROM t WHERE txn_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
m AS (SELECT avg(amount) AS ma, avg(age_days) AS md FROM fit),
c AS (SELECT city FROM fit WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT txn_id, coalesce(t.city, (SELECT city FROM c)) AS city, coalesce(amount, ma) AS amount, coalesce(age_days, md) AS age_days
FROM t CROSS JOIN m
