-- Cohen's kappa and Matthews correlation per model on test rows.
WITH test AS (
  SELECT DISTINCT ON (model, sample_id) * FROM model_scores WHERE fold = -1
), cnt AS (
  SELECT model, count(*) AS n,
         count(*) FILTER (WHERE true_label <> 'SAFE' AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE true_label = 'SAFE' AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 'SAFE' AND score < 0.5) AS tn,
         count(*) FILTER (WHERE true_label <> 'SAFE' AND score < 0.5) AS fn
  FROM test GROUP BY model
), met AS (
  SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM cnt
), met2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM met
), agr AS (
  SELECT model,
         CASE WHEN pe = 1 THEN 0.0 ELSE (po - pe) / (1 - pe) END AS kappa,
         CASE WHEN root = 0 THEN 0.0 ELSE (tp * tn - fp * fn) / root END AS mcc
  FROM (SELECT model, tp::DOUBLE AS tp, fp::DOUBLE AS fp, tn::DOUBLE AS tn, fn::DOUBLE AS fn,
               (tp + tn)::DOUBLE / n AS po,
               ((tp + fn)::DOUBLE / n) * ((tp + fp)::DOUBLE / n) + ((tn + fp)::DOUBLE / n) * ((tn + fn)::DOUBLE / n) AS pe,
               sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) AS root
        FROM cnt)
)
SELECT model, kappa, mcc FROM agr
