SELECT SecurityID,
       CAST(coalesce(sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN LastQty END), 0) AS BIGINT) AS instrumentLiquidity,
       coalesce(avg(CASE WHEN TradeDate BETWEEN DATE '2025-06-30' - 7 AND DATE '2025-06-30' THEN LastPx END), 0.0) AS averageTradedPrice
FROM trade_reports
WHERE SecurityID IS NOT NULL
GROUP BY SecurityID
