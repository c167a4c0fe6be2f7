WITH
-- include: part_parsed_rfqs
SELECT r.msg_offset, r."asOf", CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedYearToDate
FROM rfqs r LEFT JOIN trade_reports t
  ON t.EntityId = r.entityId AND t.TradeDate >= DATE '2025-01-01' AND t.TradeDate <= r."asOf"
GROUP BY r.msg_offset, r."asOf"
