-- Noise share and number of clusters of trips grouped by recorded weather.
WITH t AS (SELECT lower(trim(weather)) AS label FROM (SELECT DISTINCT ON (trip_id) * FROM trips))
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE label IS NULL)::BIGINT AS noise_rows,
       count(*) FILTER (WHERE label IS NULL) / count(*)::DOUBLE AS noise_share, count(DISTINCT label)::BIGINT AS clusters
FROM t
