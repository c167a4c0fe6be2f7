WITH
-- include: part_parsed_rfqs
SELECT t.*
FROM rfqs r JOIN trade_reports t
  ON r.msg_offset = 0 AND t.EntityId = r.entityId AND t.LastQty IS NOT NULL
 AND t.TradeDate >= r."asOf" - 365 AND t.TradeDate <= r."asOf"
