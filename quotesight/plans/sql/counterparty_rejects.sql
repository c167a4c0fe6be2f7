WITH
-- include: part_static
SELECT line_no, line FROM counterparty_classified
WHERE NOT blank AND NOT header AND (traderId IS NULL OR entityId IS NULL)
