-- MRR, NDCG at 3, MAP and hit rate of the logged top-three vias per model version.
WITH r AS (SELECT DISTINCT * FROM prediction_logs WHERE actual_via_chosen IS NOT NULL),
pos AS (
  SELECT model_version,
         list_position(list_filter([via_rank1, via_rank2, via_rank3], lambda x: x IS NOT NULL), actual_via_chosen) AS p
  FROM r
)
SELECT model_version, count(*)::BIGINT AS n,
       avg(CASE WHEN p > 0 THEN 1.0 / p ELSE 0.0 END) AS mrr,
       avg(CASE WHEN p > 0 THEN 1.0 / log2(p + 1) ELSE 0.0 END) AS ndcg_at_3,
       avg(CASE WHEN p > 0 THEN 1.0 / p ELSE 0.0 END) AS map,
       avg(CASE WHEN p > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate_at_3
FROM pos GROUP BY model_version
