-- Precision and recall per model at each distinct score threshold.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
),
tot AS (SELECT model, count(*) FILTER (WHERE true_label <> 'SAFE') AS P FROM test GROUP BY model),
th AS (SELECT DISTINCT model, score AS t FROM test),
c AS (
  SELECT th.model, th.t,
         (SELECT count(*) FROM test x WHERE x.model = th.model AND x.true_label <> 'SAFE' AND x.score >= th.t) AS tp,
         (SELECT count(*) FROM test x WHERE x.model = th.model AND x.score >= th.t) AS pp
  FROM th
)
SELECT c.model, c.t AS threshold, CASE WHEN pp = 0 THEN 0.0 ELSE tp::DOUBLE / pp END AS precision,
       CASE WHEN tot.P = 0 THEN 0.0 ELSE tp::DOUBLE / tot.P END AS recall
FROM c JOIN tot USING (model)
