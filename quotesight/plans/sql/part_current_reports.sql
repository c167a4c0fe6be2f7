-- The last version of every report in all_reports; rows without an id once each.
current_reports AS (
    SELECT * EXCLUDE (version) FROM (
        SELECT *, row_number() OVER (PARTITION BY TradeReportId ORDER BY
            TransactTime DESC NULLS LAST, TraderId DESC NULLS LAST, EntityId DESC NULLS LAST, MsgType DESC NULLS LAST,
            PreviouslyReported DESC NULLS LAST, SecurityID DESC NULLS LAST, SecurityIdSource DESC NULLS LAST, LastQty DESC NULLS LAST,
            TradeDate DESC NULLS LAST, LastPx DESC NULLS LAST, NoSides DESC NULLS LAST, Side DESC NULLS LAST,
            OrderID DESC NULLS LAST, Currency DESC NULLS LAST) AS version
        FROM all_reports WHERE TradeReportId IS NOT NULL)
    WHERE version = 1
    UNION ALL
    SELECT DISTINCT * FROM all_reports WHERE TradeReportId IS NULL
)
