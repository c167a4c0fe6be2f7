WITH sums AS (
    SELECT EntityId, SecurityID,
           count(CASE WHEN TradeDate = DATE '2025-06-30' THEN 1 END) AS today,
           count(CASE WHEN TradeDate > DATE '2025-06-30' - 7 AND TradeDate <= DATE '2025-06-30' THEN 1 END) AS week,
           count(CASE WHEN TradeDate > DATE '2024-06-30' AND TradeDate <= DATE '2025-06-30' THEN 1 END) AS year,
           sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-23' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '1' THEN LastQty END) AS wbuy,
           count(CASE WHEN TradeDate BETWEEN DATE '2025-06-23' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '1' THEN LastQty END) AS nwbuy,
           sum(CASE WHEN TradeDate BETWEEN DATE '2025-06-23' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '2' THEN LastQty END) AS wsell,
           count(CASE WHEN TradeDate BETWEEN DATE '2025-06-23' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '2' THEN LastQty END) AS nwsell,
           sum(CASE WHEN TradeDate BETWEEN DATE '2025-05-30' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '1' THEN LastQty END) AS mbuy,
           count(CASE WHEN TradeDate BETWEEN DATE '2025-05-30' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '1' THEN LastQty END) AS nmbuy,
           sum(CASE WHEN TradeDate BETWEEN DATE '2025-05-30' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '2' THEN LastQty END) AS msell,
           count(CASE WHEN TradeDate BETWEEN DATE '2025-05-30' AND DATE '2025-06-30' AND trim(Side, E' \t\n\r') = '2' THEN LastQty END) AS nmsell
    FROM trade_reports
    WHERE EntityId IS NOT NULL AND SecurityID IS NOT NULL
    GROUP BY EntityId, SecurityID
)
SELECT EntityId, SecurityID,
       today AS tradesWithEntityToday, week AS tradesWithEntityPastWeek, year AS tradesWithEntityPastYear,
       CASE WHEN nwbuy = 0 OR nwsell = 0 OR wsell = 0 THEN -1
            ELSE CAST(trunc(least(greatest(CAST(wbuy AS DOUBLE) * 100 / CAST(wsell AS DOUBLE) + 0.5, -2147483648), 2147483647)) AS INTEGER) END AS tradeSideBiasWeek,
       CASE WHEN nmbuy = 0 OR nmsell = 0 OR msell = 0 THEN -1
            ELSE CAST(trunc(least(greatest(CAST(mbuy AS DOUBLE) * 100 / CAST(msell AS DOUBLE) + 0.5, -2147483648), 2147483647)) AS INTEGER) END AS tradeSideBiasMonth
FROM sums
