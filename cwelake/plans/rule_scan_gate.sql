-- Per repository and CWE: finding counts by severity, a total row per repository, and the gate.
WITH files AS (
  SELECT repo, path, regexp_extract(path, '[^/]*$') AS fname, content FROM source_files
), typed AS (
  SELECT repo, path,
         CASE WHEN strpos(fname, '.') > 0 THEN regexp_extract(fname, '[^.]*$') ELSE '' END AS ext,
         content
  FROM files
), tree AS (
  SELECT repo, path, ext,
         CASE WHEN ext IN ('c','h','cpp','go') THEN 'c' WHEN ext = 'java' THEN 'java'
              WHEN ext = 'py' THEN 'python' WHEN ext = 'js' THEN 'javascript'
              WHEN ext = 'php' THEN 'php' ELSE 'other' END AS language,
         regexp_replace(replace(decode(regexp_replace(content::varchar, '(\\x(?:C[2-9A-F]|D[0-9A-F])\\x[89AB][0-9A-F]|\\xE0\\x[AB][0-9A-F]\\x[89AB][0-9A-F]|\\x(?:E[1-9A-C]|E[EF])(?:\\x[89AB][0-9A-F]){2}|\\xED\\x[89][0-9A-F]\\x[89AB][0-9A-F]|\\xF0\\x[9AB][0-9A-F](?:\\x[89AB][0-9A-F]){2}|\\xF[1-3](?:\\x[89AB][0-9A-F]){3}|\\xF4\\x8[0-9A-F](?:\\x[89AB][0-9A-F]){2})|\\x[89A-F][0-9A-F]', '\1', 'g')::blob), chr(65533), ''), '\r\n?', chr(10), 'g') AS content
  FROM typed
  WHERE ext IN ('c','h','cpp','java','py','js','php','go')
    AND NOT contains(lower(path), 'venv') AND NOT contains(lower(path), 'node_modules')
    AND NOT contains(lower(path), '__pycache__') AND NOT contains(lower(path), '.git')
), rules(rule_id, type, rx, description, cwe_id, severity) AS (VALUES
  ('SQL Injection#1', 'SQL Injection', 'execute[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*["'']SELECT.*?\+', 'String concatenation in SQL query', 'CWE-89', 'CRITICAL'),
  ('SQL Injection#2', 'SQL Injection', '\.format[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\(.*?SELECT', 'String formatting in SQL query', 'CWE-89', 'CRITICAL'),
  ('SQL Injection#3', 'SQL Injection', 'f["'']SELECT.*?\{', 'F-string in SQL query', 'CWE-89', 'CRITICAL'),
  ('Command Injection#1', 'Command Injection', 'os\.system[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([^)]*\+', 'String concatenation in system command', 'CWE-78', 'CRITICAL'),
  ('Command Injection#2', 'Command Injection', 'subprocess\.(call|run|Popen)\([^)]*\+', 'Unsafe subprocess usage', 'CWE-78', 'CRITICAL'),
  ('Command Injection#3', 'Command Injection', 'eval[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\(', 'Use of eval() - potential code injection', 'CWE-78', 'CRITICAL'),
  ('Path Traversal#1', 'Path Traversal', 'open[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\([^)]*\+', 'Unsafe file path concatenation', 'CWE-22', 'HIGH'),
  ('Path Traversal#2', 'Path Traversal', '\.\./', 'Potential path traversal pattern', 'CWE-22', 'HIGH'),
  ('Hard-coded Secrets#1', 'Hard-coded Secrets', 'password[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*=[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*["''][^"'']+["'']', 'Hard-coded password', 'CWE-798', 'HIGH'),
  ('Hard-coded Secrets#2', 'Hard-coded Secrets', 'api_key[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*=[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*["''][^"'']+["'']', 'Hard-coded API key', 'CWE-798', 'HIGH'),
  ('Hard-coded Secrets#3', 'Hard-coded Secrets', 'secret[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*=[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*["''][^"'']+["'']', 'Hard-coded secret', 'CWE-798', 'HIGH'),
  ('Insecure Deserialization#1', 'Insecure Deserialization', 'pickle\.loads?\(', 'Unsafe pickle usage', 'CWE-502', 'CRITICAL'),
  ('Insecure Deserialization#2', 'Insecure Deserialization', 'yaml\.load\(', 'Unsafe YAML load', 'CWE-502', 'CRITICAL'),
  ('Weak Cryptography#1', 'Weak Cryptography', 'md5\(', 'Use of MD5 (weak hash)', 'CWE-327', 'MEDIUM'),
  ('Weak Cryptography#2', 'Weak Cryptography', 'sha1\(', 'Use of SHA1 (weak hash)', 'CWE-327', 'MEDIUM')
), lines AS (
  SELECT repo, path, unnest(string_split(content, chr(10))) AS text,
         generate_subscripts(string_split(content, chr(10)), 1) AS line
  FROM tree
), findings AS (
  SELECT l.repo, l.path, CAST(l.line AS INTEGER) AS line, r.rule_id, r.type, r.description, r.cwe_id,
         r.severity, 0.85 AS confidence,
         regexp_replace(l.text, '^[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS snippet
  FROM lines l JOIN rules r ON regexp_matches(l.text, '(?i)' || r.rx)
),
per_cwe AS (
  SELECT repo, cwe_id, count(*) AS findings, count(DISTINCT path) AS files,
         count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
         count(*) FILTER (WHERE severity = 'HIGH') AS high,
         count(*) FILTER (WHERE severity = 'MEDIUM') AS medium,
         count(*) FILTER (WHERE severity = 'LOW') AS low
  FROM findings GROUP BY repo, cwe_id
), per_repo AS (
  SELECT repo, count(*) AS findings, count(DISTINCT path) AS files,
         count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
         count(*) FILTER (WHERE severity = 'HIGH') AS high,
         count(*) FILTER (WHERE severity = 'MEDIUM') AS medium,
         count(*) FILTER (WHERE severity = 'LOW') AS low
  FROM findings GROUP BY repo
), repos AS (SELECT DISTINCT repo FROM source_files),
totals AS (
  SELECT r.repo, CAST(NULL AS VARCHAR) AS cwe_id, coalesce(p.findings, 0) AS findings,
         coalesce(p.files, 0) AS files, coalesce(p.critical, 0) AS critical, coalesce(p.high, 0) AS high,
         coalesce(p.medium, 0) AS medium, coalesce(p.low, 0) AS low
  FROM repos r LEFT JOIN per_repo p USING (repo)
)
SELECT u.*, CASE WHEN t.critical > 0 THEN 'fail' ELSE 'pass' END AS gate
FROM (SELECT * FROM per_cwe UNION ALL SELECT * FROM totals) u JOIN totals t USING (repo)
