WITH
-- include: part_parsed_rfqs
,
known AS (SELECT * FROM trade_reports WHERE SecurityID IS NOT NULL AND TradeDate IS NOT NULL AND LastPx IS NOT NULL),
days AS (SELECT DISTINCT SecurityID, TradeDate FROM known),
usual AS (
    SELECT d.SecurityID, d.TradeDate, median(k.LastPx) AS usualPrice
    FROM days d JOIN known k ON k.SecurityID = d.SecurityID AND k.TradeDate BETWEEN d.TradeDate - 7 AND d.TradeDate + 7
    GROUP BY ALL
)
SELECT k.TradeReportId, k.SecurityID, k.TradeDate, k.LastPx, u.usualPrice,
       (SELECT count(*) FROM rfqs r WHERE r.isin = k.SecurityID AND k.TradeDate BETWEEN r."asOf" - 7 AND r."asOf") AS rfqs
FROM known k JOIN usual u USING (SecurityID, TradeDate)
WHERE abs(k.LastPx - u.usualPrice) * 100 > abs(u.usualPrice) * 10
