-- Entropy, cross-entropy, KL divergence and mutual information of merchant type and the fraud label (natural logs).
WITH t AS (SELECT merchant_type, is_fraud FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)),
n AS (SELECT count(*)::DOUBLE AS total, count(*) FILTER (WHERE is_fraud = 1)::DOUBLE AS nf, count(*) FILTER (WHERE is_fraud <> 1)::DOUBLE AS nl FROM t),
m AS (SELECT merchant_type, count(*) AS nm, count(*) FILTER (WHERE is_fraud = 1) AS f, count(*) FILTER (WHERE is_fraud <> 1) AS l FROM t GROUP BY 1),
lab AS (SELECT is_fraud, count(*) AS c FROM t GROUP BY 1),
cells AS (SELECT merchant_type, is_fraud, count(*) AS c FROM t GROUP BY 1, 2),
h AS (
  SELECT -sum(nm / total * ln(nm / total)) AS h_m,
         sum(CASE WHEN f > 0 THEN (f / nf) * ln((f / nf) / (l / nl)) END) AS kl,
         max(CASE WHEN f > 0 AND l = 0 THEN 1 ELSE 0 END) AS inf,
         -sum(CASE WHEN f > 0 THEN (f / nf) * ln(f / nf) ELSE 0 END) AS h_f
  FROM m, n
),
hl AS (SELECT -sum(c / total * ln(c / total)) AS h_l FROM lab, n),
mi AS (
  SELECT sum((cells.c / total) * ln((cells.c / total) / ((m.nm / total) * (lab.c / total)))) AS mi
  FROM cells JOIN m USING (merchant_type) JOIN lab USING (is_fraud), n
),
k AS (SELECT CASE WHEN inf = 1 THEN NULL ELSE kl END AS kl, h_m, h_f FROM h)
SELECT 'entropy_merchant_type' AS measure, h_m AS value FROM k
UNION ALL SELECT 'entropy_is_fraud', h_l FROM hl
UNION ALL SELECT 'mutual_information', mi FROM mi
UNION ALL SELECT 'kl_fraud_vs_legit', kl FROM k
UNION ALL SELECT 'cross_entropy_fraud_vs_legit', h_f + kl FROM k
