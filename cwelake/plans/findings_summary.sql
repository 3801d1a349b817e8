-- Counts per (repo or ALL, dimension, value); severity levels zero-filled; distinct files.
WITH norm AS (
  SELECT CAST(finding_id AS BIGINT) AS finding_id, repo, file AS path, CAST(line AS INTEGER) AS line, scanner,
         coalesce(vulnerability_type, type) AS type,
         CASE WHEN regexp_full_match(cwe, '[0-9]+') THEN 'CWE-' || cwe ELSE cwe END AS cwe_id,
         upper(regexp_replace(coalesce(severity, risk_level), '^[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS severity,
         CAST(CASE WHEN coalesce(confidence, probability) > 1 THEN coalesce(confidence, probability) / 100.0
              ELSE coalesce(confidence, probability) END AS DOUBLE) AS confidence,
         description, code_snippet AS snippet, scanned_at
  FROM scan_findings
), two AS (
  SELECT repo AS r, * EXCLUDE (repo) FROM norm UNION ALL SELECT 'ALL' AS r, * EXCLUDE (repo) FROM norm
), counted AS (
  SELECT r AS repo, 'severity' AS dimension, severity AS value, count(*) AS count FROM two GROUP BY 1, 3
  UNION ALL SELECT r, 'type', type, count(*) FROM two GROUP BY r, type
  UNION ALL SELECT r, 'scanner', scanner, count(*) FROM two GROUP BY r, scanner
), repos AS (SELECT DISTINCT r AS repo FROM two),
zero AS (
  SELECT repo, 'severity' AS dimension, v AS value, 0 AS count
  FROM repos, (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW')) s(v)
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.repo = repos.repo AND c.dimension = 'severity' AND c.value = s.v)
)
SELECT repo, dimension, value, CAST(count AS BIGINT) AS count FROM counted
UNION ALL SELECT repo, dimension, value, CAST(count AS BIGINT) FROM zero
UNION ALL SELECT r, 'files', CAST(NULL AS VARCHAR), count(DISTINCT path) FROM two GROUP BY r
