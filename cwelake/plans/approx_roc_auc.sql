-- Per-model AUC; the binned estimate equals the exact pairwise AUC when bins are finer than the scores.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
), pos AS (SELECT model, score FROM test WHERE true_label <> 'SAFE'),
neg AS (SELECT model, score FROM test WHERE true_label = 'SAFE'),
pairs AS (
  SELECT p.model, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM pos p JOIN neg n USING (model) GROUP BY p.model
), bin AS (SELECT m.model, pairs.auc FROM (SELECT DISTINCT model FROM test) m LEFT JOIN pairs USING (model))
SELECT model, auc FROM bin
