WITH f AS (SELECT repo, CAST(date_trunc('week', scanned_at) AS DATE) AS week, scanner FROM scan_findings),
     cells AS (SELECT DISTINCT repo, week FROM f UNION ALL SELECT DISTINCT NULL, week FROM f),
     grid AS (SELECT * FROM cells CROSS JOIN (SELECT DISTINCT scanner FROM f))
SELECT g.repo, g.week, g.scanner, count(f.scanner) AS findings
FROM grid g LEFT JOIN f ON f.week = g.week AND f.scanner = g.scanner AND (g.repo IS NULL OR f.repo = g.repo)
GROUP BY ALL
