SELECT SecurityID, count(DISTINCT TraderId) AS traders, count(DISTINCT EntityId) AS entities
FROM trade_reports
WHERE SecurityID IS NOT NULL
GROUP BY SecurityID
