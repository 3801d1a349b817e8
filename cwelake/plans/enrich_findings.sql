-- Weakness name and severity of each finding under severity profiles A, B and C.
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
SELECT finding_id, 'A' AS profile, cwe_id,
       CASE cwe_id WHEN 'CWE-89' THEN 'SQL Injection' WHEN 'CWE-78' THEN 'Command Injection'
         WHEN 'CWE-79' THEN 'Cross-Site Scripting (XSS)' WHEN 'CWE-22' THEN 'Path Traversal'
         WHEN 'CWE-798' THEN 'Hard-coded Credentials' WHEN 'CWE-327' THEN 'Weak Cryptography'
         WHEN 'CWE-502' THEN 'Insecure Deserialization' WHEN 'CWE-352' THEN 'Cross-Site Request Forgery (CSRF)'
         WHEN 'CWE-611' THEN 'XML External Entity (XXE)' WHEN 'CWE-94' THEN 'Code Injection'
         ELSE 'Unknown Vulnerability' END AS cwe_name,
       CASE WHEN cwe_id IN ('CWE-89', 'CWE-78', 'CWE-94') THEN 'CRITICAL'
            WHEN cwe_id IN ('CWE-79', 'CWE-22', 'CWE-502', 'CWE-798') THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM norm
UNION ALL
SELECT finding_id, 'B', cwe_id,
       CASE cwe_id WHEN 'CWE-89' THEN 'SQL Injection' WHEN 'CWE-78' THEN 'OS Command Injection'
         WHEN 'CWE-79' THEN 'Cross-Site Scripting (XSS)' WHEN 'CWE-22' THEN 'Path Traversal'
         WHEN 'CWE-798' THEN 'Hard-coded Credentials' WHEN 'CWE-327' THEN 'Broken Cryptography'
         WHEN 'CWE-502' THEN 'Deserialization' WHEN 'CWE-352' THEN 'CSRF' WHEN 'CWE-611' THEN 'XXE'
         WHEN 'CWE-94' THEN 'Code Injection' ELSE 'Unknown' END,
       CASE WHEN cwe_id IN ('CWE-89', 'CWE-78', 'CWE-94') THEN 'CRITICAL'
            WHEN cwe_id IN ('CWE-79', 'CWE-22', 'CWE-502', 'CWE-611', 'CWE-798') THEN 'HIGH' ELSE 'MEDIUM' END
FROM norm
UNION ALL
SELECT finding_id, 'C', cwe_id,
       CASE cwe_id WHEN 'CWE-89' THEN 'SQL Injection' WHEN 'CWE-78' THEN 'Command Injection'
         WHEN 'CWE-79' THEN 'Cross-Site Scripting (XSS)' WHEN 'CWE-22' THEN 'Path Traversal'
         WHEN 'CWE-798' THEN 'Hard-coded Credentials' WHEN 'CWE-327' THEN 'Weak Cryptography'
         WHEN 'CWE-502' THEN 'Insecure Deserialization' WHEN 'CWE-352' THEN 'CSRF' WHEN 'CWE-611' THEN 'XXE Injection'
         WHEN 'CWE-94' THEN 'Code Injection' ELSE 'Potential Vulnerability' END,
       CASE WHEN cwe_id IN ('CWE-89', 'CWE-78', 'CWE-94', 'CWE-502') THEN 'CRITICAL'
            WHEN cwe_id IN ('CWE-79', 'CWE-22', 'CWE-798', 'CWE-611') THEN 'HIGH'
            WHEN cwe_id IN ('CWE-327', 'CWE-352') THEN 'MEDIUM' ELSE 'LOW' END
FROM norm
