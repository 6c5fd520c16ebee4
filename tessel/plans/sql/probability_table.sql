-- Joint, marginal and conditional frequencies of city and merchant type with the fraud rate per cell.
WITH t AS (SELECT lower(trim(city)) AS city, merchant_type, is_fraud FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)),
n AS (SELECT count(*)::DOUBLE AS total FROM t),
c AS (SELECT city, count(*) AS n_city FROM t GROUP BY city),
m AS (SELECT merchant_type, count(*) AS n_merch FROM t GROUP BY merchant_type),
cells AS (SELECT city, merchant_type, count(*) AS n, avg(is_fraud::DOUBLE) AS fraud_rate FROM t GROUP BY city, merchant_type)
SELECT cells.city, cells.merchant_type, cells.n::BIGINT AS n, cells.n / n.total AS p_joint, c.n_city / n.total AS p_city,
       m.n_merch / n.total AS p_merchant, cells.n / c.n_city::DOUBLE AS p_merchant_given_city, fraud_rate
FROM cells CROSS JOIN n
JOIN c ON c.city IS NOT DISTINCT FROM cells.city
JOIN m ON m.merchant_type IS NOT DISTINCT FROM cells.merchant_type
