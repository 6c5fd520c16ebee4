-- Flown via against top-ranked via over resolved predictions, zero-filled.
WITH r AS (SELECT DISTINCT * FROM prediction_logs WHERE actual_via_chosen IS NOT NULL),
pairs AS (SELECT actual_via_chosen AS actual, via_rank1 AS predicted, count(*) AS n FROM r GROUP BY 1, 2),
labels AS (SELECT actual AS l FROM pairs UNION SELECT predicted FROM pairs)
SELECT a.l AS actual, p.l AS predicted, coalesce(pairs.n, 0)::BIGINT AS n
FROM labels a CROSS JOIN labels p
LEFT JOIN pairs ON pairs.actual = a.l AND pairs.predicted = p.l
