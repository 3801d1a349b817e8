-- Mean and population std of per-fold F1 and accuracy, per model.
WITH cv AS (SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold BETWEEN 0 AND 4),
cnt AS (
  SELECT model, fold, count(*) AS n,
         count(*) FILTER (WHERE true_label <> 'SAFE' AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE true_label = 'SAFE' AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 'SAFE' AND score < 0.5) AS tn,
         count(*) FILTER (WHERE true_label <> 'SAFE' AND score < 0.5) AS fn
  FROM cv GROUP BY model, fold
), m AS (
  SELECT model, fold, (tp + tn)::DOUBLE / n AS acc,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r
  FROM cnt
), m2 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
SELECT model, CAST(count(DISTINCT fold) AS INTEGER) AS folds, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
       avg(acc) AS accuracy_mean, stddev_pop(acc) AS accuracy_std
FROM m2 GROUP BY model
