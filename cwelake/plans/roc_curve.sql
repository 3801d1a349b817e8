-- (fpr, tpr) per model at each distinct score threshold, plus the (0, 0) point at a null threshold.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
),
tot AS (SELECT model, count(*) FILTER (WHERE true_label <> 'SAFE') AS P, count(*) FILTER (WHERE true_label = 'SAFE') AS N FROM test GROUP BY model),
th AS (SELECT DISTINCT model, score AS t FROM test)
SELECT th.model, th.t AS threshold,
       CASE WHEN tot.N = 0 THEN 0.0 ELSE (SELECT count(*) FROM test x WHERE x.model = th.model AND x.true_label = 'SAFE' AND x.score >= th.t)::DOUBLE / tot.N END AS fpr,
       CASE WHEN tot.P = 0 THEN 0.0 ELSE (SELECT count(*) FROM test x WHERE x.model = th.model AND x.true_label <> 'SAFE' AND x.score >= th.t)::DOUBLE / tot.P END AS tpr
FROM th JOIN tot USING (model)
UNION ALL SELECT model, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM tot
