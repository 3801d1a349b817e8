-- Advisory summaries over 100 characters as vulnerable samples labelled by CWE.
WITH s AS (
  SELECT summary AS code,
         CASE WHEN regexp_extract(coalesce(cwe_id, ''), 'CWE-(\d+)', 1) <> '' THEN 'CWE-' || regexp_extract(coalesce(cwe_id, ''), 'CWE-(\d+)', 1)
              ELSE 'CWE-Unknown' END AS label
  FROM function_changes WHERE length(summary) > 100
)
SELECT md5('BigVul|' || code || '|' || label || '|None') AS sample_id, code, label, true AS vulnerable,
       'c' AS language, 'BigVul' AS source, CAST(NULL AS VARCHAR) AS project
FROM s
