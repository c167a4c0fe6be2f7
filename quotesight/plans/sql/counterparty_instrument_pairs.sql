WITH
-- include: part_static
,
cps AS (SELECT * FROM counterparties ORDER BY line_no LIMIT 50),
ins AS (SELECT * FROM instruments ORDER BY line_no LIMIT 50)
SELECT c.line_no AS cpty_line_no, i.line_no AS instr_line_no, c.traderId, c.entityId, i.isin, i.price
FROM cps c, ins i
