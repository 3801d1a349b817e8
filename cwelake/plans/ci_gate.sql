-- Per repository: CRITICAL findings and the verdict.
WITH norm AS (
  SELECT CAST(finding_id AS BIGINT) AS finding_id, repo, file AS path, CAST(line AS INTEGER) AS line, scanner,
         coalesce(vulnerability_type, type) AS type,
         CASE WHEN regexp_full_match(cwe, '[0-9]+') THEN 'CWE-' || cwe ELSE cwe END AS cwe_id,
         upper(regexp_replace(coalesce(severity, risk_level), '^[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS severity,
         CAST(CASE WHEN coalesce(confidence, probability) > 1 THEN coalesce(confidence, probability) / 100.0
              ELSE coalesce(confidence, probability) END AS DOUBLE) AS confidence,
         description, code_snippet AS snippet, scanned_at
  FROM scan_findings
)
SELECT repo, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       CASE WHEN count(*) FILTER (WHERE severity = 'CRITICAL') > 0 THEN 'fail' ELSE 'pass' END AS verdict
FROM norm GROUP BY repo
