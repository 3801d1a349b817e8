-- All positives and the first three negatives per positive by (sample_id, code).
WITH jsonl AS (
  SELECT md5('DiverseVul|' || func || '|' || label || '|' || coalesce(project, 'None')) AS sample_id, func AS code,
         label, target = 1 AS vulnerable, 'c' AS language, 'DiverseVul' AS source, project
  FROM (SELECT func, target, project,
               CASE WHEN target = 0 THEN 'SAFE'
                    WHEN regexp_extract(coalesce(cwe, ''), '(\d+)', 1) <> '' THEN 'CWE-' || regexp_extract(coalesce(cwe, ''), '(\d+)', 1)
                    ELSE 'CWE-Unknown' END AS label
        FROM code_functions WHERE length(func) >= 50)
), capped AS (
  SELECT * FROM jsonl WHERE vulnerable
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (ORDER BY sample_id, code) AS rn FROM jsonl WHERE NOT vulnerable)
  WHERE rn <= 3 * (SELECT count(*) FROM jsonl WHERE vulnerable)
)
SELECT * FROM capped
