-- Binary AUC (pairwise, ties half) and support-weighted one-vs-rest AUC of class probabilities.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
), pos AS (SELECT model, score FROM test WHERE true_label <> 'SAFE'),
neg AS (SELECT model, score FROM test WHERE true_label = 'SAFE'),
pairs AS (
  SELECT p.model, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM pos p JOIN neg n USING (model) GROUP BY p.model
), bin AS (SELECT m.model, pairs.auc FROM (SELECT DISTINCT model FROM test) m LEFT JOIN pairs USING (model)),
probs AS (SELECT * FROM test WHERE class_probs IS NOT NULL),
lab AS (SELECT DISTINCT model, true_label AS label FROM probs),
pl AS (SELECT p.model, l.label, coalesce(p.class_probs[l.label], 0.0) AS p, p.true_label = l.label AS y
       FROM probs p JOIN lab l USING (model)),
ovr AS (
  SELECT a.model, a.label, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM pl a JOIN pl b ON a.model = b.model AND a.label = b.label AND a.y AND NOT b.y
  GROUP BY a.model, a.label
), sup AS (SELECT model, label, count(*) FILTER (WHERE y) AS s FROM pl GROUP BY model, label),
multi AS (
  SELECT sup.model, sum(ovr.auc * sup.s) / sum(CASE WHEN ovr.auc IS NOT NULL THEN sup.s END) AS multiclass_auc
  FROM sup LEFT JOIN ovr USING (model, label) GROUP BY sup.model
)
SELECT bin.model, bin.auc AS binary_auc, multi.multiclass_auc FROM bin LEFT JOIN multi USING (model)
