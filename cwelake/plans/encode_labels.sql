-- Distinct labels in code-point order with indexes from 0.
WITH jsonl AS (
  SELECT md5('DiverseVul|' || func || '|' || label || '|' || coalesce(project, 'None')) AS sample_id, func AS code,
         label, target = 1 AS vulnerable, 'c' AS language, 'DiverseVul' AS source, project
  FROM (SELECT func, target, project,
               CASE WHEN target = 0 THEN 'SAFE'
                    WHEN regexp_extract(coalesce(cwe, ''), '(\d+)', 1) <> '' THEN 'CWE-' || regexp_extract(coalesce(cwe, ''), '(\d+)', 1)
                    ELSE 'CWE-Unknown' END AS label
        FROM code_functions WHERE length(func) >= 50)
)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT label FROM jsonl WHERE label IS NOT NULL)
