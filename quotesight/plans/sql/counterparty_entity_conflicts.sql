WITH
-- include: part_static
SELECT t.TraderId, t.EntityId, count(*) AS tradeCount
FROM trade_reports t
WHERE t.TraderId IS NOT NULL AND t.EntityId IS NOT NULL
  AND EXISTS (SELECT 1 FROM counterparties c WHERE c.traderId = t.TraderId)
  AND NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.traderId = t.TraderId AND c.entityId = t.EntityId)
GROUP BY t.TraderId, t.EntityId
