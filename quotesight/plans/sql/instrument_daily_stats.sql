SELECT SecurityID, TradeDate,
       count(*) AS tradeCount,
       CAST(coalesce(sum(LastQty), 0) AS BIGINT) AS volume,
       avg(LastPx) AS avgPx, min(LastPx) AS minPx, max(LastPx) AS maxPx,
       CAST(coalesce(sum(CASE WHEN trim(Side, E' \t\n\r') = '1' THEN LastQty END), 0) AS BIGINT) AS buyVolume,
       CAST(coalesce(sum(CASE WHEN trim(Side, E' \t\n\r') = '2' THEN LastQty END), 0) AS BIGINT) AS sellVolume
FROM trade_reports
WHERE SecurityID IS NOT NULL AND TradeDate IS NOT NULL
GROUP BY SecurityID, TradeDate
