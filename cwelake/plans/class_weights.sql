-- Balanced weights n / (k * n_class) of the training rows.
WITH jsonl AS (
  SELECT md5('DiverseVul|' || func || '|' || label || '|' || coalesce(project, 'None')) AS sample_id, func AS code,
         label, target = 1 AS vulnerable, 'c' AS language, 'DiverseVul' AS source, project
  FROM (SELECT func, target, project,
               CASE WHEN target = 0 THEN 'SAFE'
                    WHEN regexp_extract(coalesce(cwe, ''), '(\d+)', 1) <> '' THEN 'CWE-' || regexp_extract(coalesce(cwe, ''), '(\d+)', 1)
                    ELSE 'CWE-Unknown' END AS label
        FROM code_functions WHERE length(func) >= 50)
), split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5('42|' || sample_id)) <= round(count(*) OVER (PARTITION BY label) * 0.2)
                 THEN 'test' ELSE 'train' END AS split
  FROM jsonl
), c AS (SELECT label, count(*) AS rows FROM split WHERE split = 'train' GROUP BY label)
SELECT label, rows, CAST(sum(rows) OVER () AS DOUBLE) / (count(*) OVER () * rows) AS weight FROM c
