SELECT EntityId,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-30' - 7 AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS volumeTradedWeekToDate,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS volumeTradedMonthToDate,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-30' - 365 AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS volumeTradedYearToDate
FROM trade_reports
WHERE EntityId IS NOT NULL
GROUP BY EntityId
