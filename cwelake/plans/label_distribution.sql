-- Count, share and rank per label.
WITH jsonl AS (
  SELECT md5('DiverseVul|' || func || '|' || label || '|' || coalesce(project, 'None')) AS sample_id, func AS code,
         label, target = 1 AS vulnerable, 'c' AS language, 'DiverseVul' AS source, project
  FROM (SELECT func, target, project,
               CASE WHEN target = 0 THEN 'SAFE'
                    WHEN regexp_extract(coalesce(cwe, ''), '(\d+)', 1) <> '' THEN 'CWE-' || regexp_extract(coalesce(cwe, ''), '(\d+)', 1)
                    ELSE 'CWE-Unknown' END AS label
        FROM code_functions WHERE length(func) >= 50)
), c AS (SELECT label, count(*) AS count FROM jsonl GROUP BY label)
SELECT label, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS rank
FROM c
