SELECT TradeReportId, EntityId, SecurityID, TradeDate, LastQty,
       CASE WHEN trim(Side, E' \t\n\r') = '1' THEN 'buy' ELSE 'sell' END AS sideKind
FROM trade_reports
WHERE trim(Side, E' \t\n\r') IN ('1', '2')
