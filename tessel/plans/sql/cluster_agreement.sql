-- ARI, NMI, homogeneity, completeness and V-measure of assumed against recorded trip weather (null is a label).
WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, coalesce(weather, chr(0) || 'null') AS truth FROM trips),
p AS (SELECT trip_id, coalesce(features.weather, chr(0) || 'null') AS pred FROM trip_predictions WHERE trip_id IS NOT NULL),
cells AS (SELECT truth, pred, count(*)::DOUBLE AS nij FROM p JOIN t USING (trip_id) GROUP BY 1, 2),
a AS (SELECT truth, sum(nij) AS ai FROM cells GROUP BY 1),
b AS (SELECT pred, sum(nij) AS bj FROM cells GROUP BY 1),
n AS (SELECT sum(nij) AS n FROM cells),
sa AS (SELECT sum(ai * (ai - 1) / 2) AS sa, -sum(ai / n * ln(ai / n)) AS ht FROM a, n),
sb AS (SELECT sum(bj * (bj - 1) / 2) AS sb, -sum(bj / n * ln(bj / n)) AS hp FROM b, n),
mi AS (SELECT sum(nij * (nij - 1) / 2) AS sij, sum(nij / n * ln(nij * n / (ai * bj))) AS mi
       FROM cells JOIN a USING (truth) JOIN b USING (pred), n),
x AS (SELECT n, sa, sb, sij, mi, ht, hp, sa * sb / (n * (n - 1) / 2) AS expected, (sa + sb) / 2 AS mx FROM n, sa, sb, mi),
y AS (SELECT *, CASE WHEN ht = 0 THEN 1.0 ELSE 1 - (ht - mi) / ht END AS hom,
             CASE WHEN hp = 0 THEN 1.0 ELSE 1 - (hp - mi) / hp END AS com FROM x)
SELECT n::BIGINT AS n, CASE WHEN mx = expected THEN 1.0 ELSE (sij - expected) / (mx - expected) END AS ari,
       CASE WHEN ht = 0 AND hp = 0 THEN 1.0 ELSE mi / ((ht + hp) / 2) END AS nmi, hom AS homogeneity, com AS completeness,
       CASE WHEN hom + com = 0 THEN 0.0 ELSE 2 * hom * com / (hom + com) END AS v_measure
FROM y
