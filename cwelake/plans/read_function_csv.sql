-- Fix-commit functions over 50 characters: vulnerable keep a CWE- id, others SAFE.
WITH s AS (
  SELECT func_before AS code, vul,
         CASE WHEN vul = 0 THEN 'SAFE' WHEN starts_with(cwe_id, 'CWE-') THEN cwe_id ELSE 'CWE-Unknown' END AS label
  FROM function_changes WHERE length(func_before) > 50
)
SELECT md5('BigVul|' || code || '|' || label || '|None') AS sample_id, code, label, vul = 1 AS vulnerable,
       'c' AS language, 'BigVul' AS source, CAST(NULL AS VARCHAR) AS project
FROM s
