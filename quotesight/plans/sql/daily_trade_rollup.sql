SELECT EntityId, TraderId, SecurityID, TradeDate,
       count(*) AS tradeCount,
       CAST(coalesce(sum(LastQty), 0) AS BIGINT) AS qtySum,
       count(LastQty) AS qtyCount,
       coalesce(sum(LastPx), 0.0) AS pxSum,
       count(LastPx) AS pxCount,
       CAST(coalesce(sum(CASE WHEN trim(Side, E' \t\n\r') = '1' THEN LastQty END), 0) AS BIGINT) AS buyQty,
       count(CASE WHEN trim(Side, E' \t\n\r') = '1' THEN LastQty END) AS buyCount,
       CAST(coalesce(sum(CASE WHEN trim(Side, E' \t\n\r') = '2' THEN LastQty END), 0) AS BIGINT) AS sellQty,
       count(CASE WHEN trim(Side, E' \t\n\r') = '2' THEN LastQty END) AS sellCount
FROM trade_reports
WHERE EntityId IS NOT NULL AND TraderId IS NOT NULL AND SecurityID IS NOT NULL AND TradeDate IS NOT NULL
GROUP BY EntityId, TraderId, SecurityID, TradeDate
