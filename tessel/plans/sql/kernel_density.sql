-- Gaussian kernel density of actual trip ETA on 100 evenly spaced points, bandwidth s n^(-1/5).
WITH v AS (SELECT actual_eta AS v FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE actual_eta IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v),
h AS (SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM st),
g AS (SELECT j::INT AS j, lo + (hi - lo) * j / 99.0 AS x, n, h FROM h CROSS JOIN range(0, 100) r(j)),
d AS (SELECT v, count(*) AS c FROM v GROUP BY v)
SELECT j, x, CASE WHEN h > 0 AND n > 1 THEN sum(c * exp(-(((x - v) / h) ^ 2) / 2) / sqrt(2 * pi())) / (n * h) END AS density
FROM g CROSS JOIN d GROUP BY j, x, n, h
