WITH copies AS (
    SELECT TradeReportId, PreviouslyReported, count(*) AS n
    FROM trade_reports
    WHERE TradeReportId IS NOT NULL
    GROUP BY TraderId, EntityId, MsgType, TradeReportId, PreviouslyReported, SecurityID, SecurityIdSource,
             LastQty, TradeDate, LastPx, TransactTime, NoSides, Side, OrderID, Currency
)
SELECT TradeReportId, CAST(sum(n) AS BIGINT) AS rowCount, count(*) AS distinctRows,
       CAST(coalesce(sum(CASE WHEN PreviouslyReported = 'Y' THEN n END), 0) AS BIGINT) AS rereports
FROM copies
GROUP BY TradeReportId
HAVING sum(n) > 1
