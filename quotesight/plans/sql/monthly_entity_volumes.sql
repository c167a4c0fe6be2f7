SELECT EntityId, CAST(date_trunc('month', TradeDate) AS DATE) AS month,
       count(*) AS tradeCount, CAST(coalesce(sum(LastQty), 0) AS BIGINT) AS volume
FROM trade_reports
WHERE EntityId IS NOT NULL AND TradeDate IS NOT NULL
GROUP BY ALL
