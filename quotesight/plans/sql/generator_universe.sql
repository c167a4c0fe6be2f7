WITH
-- include: part_static
,
cps AS (SELECT * FROM counterparties ORDER BY line_no LIMIT 50),
ins AS (SELECT * FROM instruments ORDER BY line_no LIMIT 50)
SELECT 'counterparty' AS kind, line_no, traderId, entityId, CAST(NULL AS VARCHAR) AS isin, CAST(NULL AS DOUBLE) AS price FROM cps
UNION ALL
SELECT 'instrument', line_no, NULL, NULL, isin, price FROM ins
