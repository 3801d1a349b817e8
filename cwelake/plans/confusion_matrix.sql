-- True against predicted label counts per model over the full label grid of the test rows.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
),
labels AS (SELECT true_label AS l FROM test WHERE true_label IS NOT NULL UNION SELECT predicted_label FROM test WHERE predicted_label IS NOT NULL),
models AS (SELECT DISTINCT model FROM test),
conf AS (
  SELECT m.model, t.l AS true_label, p.l AS predicted_label,
         (SELECT count(*) FROM test x WHERE x.model = m.model AND x.true_label = t.l AND x.predicted_label = p.l) AS count
  FROM models m, labels t, labels p
)
SELECT model, true_label, predicted_label, count FROM conf
