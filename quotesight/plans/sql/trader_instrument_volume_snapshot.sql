SELECT TraderId, SecurityID,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-30' - 7 AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS volumeTradedSecWeekToDate,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS volumeTradedSecMonthToDate,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS volumeTradedSecYearToDate
FROM trade_reports
WHERE TraderId IS NOT NULL AND SecurityID IS NOT NULL
GROUP BY TraderId, SecurityID
