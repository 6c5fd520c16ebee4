-- Davies-Bouldin and Calinski-Harabasz indexes of trips grouped by recorded weather (null weather excluded).
WITH p AS (
  SELECT lower(trim(weather)) AS k, traffic_density AS x, actual_eta AS y
  FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
  WHERE traffic_density IS NOT NULL AND actual_eta IS NOT NULL AND weather IS NOT NULL
),
c AS (SELECT k, count(*) AS nk, avg(x) AS cx, avg(y) AS cy FROM p GROUP BY k),
s AS (SELECT p.k, avg(sqrt((x - cx) ^ 2 + (y - cy) ^ 2)) AS sk, sum((x - cx) ^ 2 + (y - cy) ^ 2) AS wk FROM p JOIN c USING (k) GROUP BY p.k),
cs AS (SELECT * FROM c JOIN s USING (k)),
o AS (SELECT count(*) AS n, avg(x) AS ox, avg(y) AS oy FROM p),
db AS (
  SELECT avg(r) AS davies_bouldin FROM (
    SELECT a.k, max((a.sk + b.sk) / sqrt((a.cx - b.cx) ^ 2 + (a.cy - b.cy) ^ 2)) AS r
    FROM cs a JOIN cs b ON a.k <> b.k GROUP BY a.k)
),
ch AS (SELECT count(*) AS kk, sum(nk * ((cx - ox) ^ 2 + (cy - oy) ^ 2)) AS bb, sum(wk) AS ww FROM cs, o)
SELECT o.n::BIGINT AS n, kk::BIGINT AS clusters, CASE WHEN kk >= 2 THEN davies_bouldin END AS davies_bouldin,
       CASE WHEN kk >= 2 THEN (bb / (kk - 1)) / (ww / (o.n - kk)) END AS calinski_harabasz
FROM o, ch, db
