-- Per-class precision, recall, F1, support, and macro and weighted averages per model.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
),
labels AS (SELECT true_label AS l FROM test WHERE true_label IS NOT NULL UNION SELECT predicted_label FROM test WHERE predicted_label IS NOT NULL),
models AS (SELECT DISTINCT model FROM test),
conf AS (
  SELECT m.model, t.l AS true_label, p.l AS predicted_label,
         (SELECT count(*) FROM test x WHERE x.model = m.model AND x.true_label = t.l AND x.predicted_label = p.l) AS count
  FROM models m, labels t, labels p
),
per AS (
  SELECT model, l AS label,
         CASE WHEN pred = 0 THEN 0.0 ELSE hit / pred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS recall, support
  FROM (SELECT c.model, c.true_label AS l, c.count::DOUBLE AS hit,
               (SELECT sum(count) FROM conf z WHERE z.model = c.model AND z.predicted_label = c.true_label) AS pred,
               (SELECT sum(count) FROM conf z WHERE z.model = c.model AND z.true_label = c.true_label) AS support
        FROM conf c WHERE c.true_label = c.predicted_label)
), per2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM per
)
SELECT model, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM per2
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM per2 GROUP BY model
UNION ALL
SELECT model, 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       CAST(sum(support) AS BIGINT)
FROM per2 GROUP BY model
