-- Risk band per (sample, model) under the 'ci' (0.95/0.85) and 'hybrid' (0.9/0.8) cut points.
WITH s AS (SELECT DISTINCT ON (model, sample_id) sample_id, model, score FROM model_scores)
SELECT sample_id, model, 'ci' AS preset, score,
       CASE WHEN score >= 0.95 THEN 'CRITICAL' WHEN score >= 0.85 THEN 'HIGH' ELSE 'MEDIUM' END AS risk FROM s
UNION ALL
SELECT sample_id, model, 'hybrid', score,
       CASE WHEN score >= 0.9 THEN 'CRITICAL' WHEN score >= 0.8 THEN 'HIGH' ELSE 'MEDIUM' END FROM s
