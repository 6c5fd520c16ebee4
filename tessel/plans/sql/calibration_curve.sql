-- Mean stand-in probability against observed fraud rate in ten probability bins.
WITH s AS (
  SELECT is_fraud AS y, amount / (amount + 1000.0) AS p
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
)
SELECT least(floor(p * 10) + 1, 10)::INT AS bin, count(*)::BIGINT AS n, avg(p) AS mean_probability, avg(y::DOUBLE) AS observed_rate
FROM s GROUP BY 1
