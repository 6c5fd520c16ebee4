-- Log loss, Brier score and hinge loss of the stand-in fraud probability.
WITH s AS (
  SELECT is_fraud::DOUBLE AS y, amount / (amount + 1000.0) AS p
  FROM (SELECT DISTINCT ON (txn_id) * FROM transactions) WHERE amount IS NOT NULL AND amount >= 0
)
SELECT count(*)::BIGINT AS n,
       -avg(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss,
       avg((p - y) ^ 2) AS brier, avg(greatest(0.0, 1 - (2 * y - 1) * (2 * p - 1))) AS hinge
FROM s
