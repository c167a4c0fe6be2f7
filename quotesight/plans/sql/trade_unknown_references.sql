WITH
-- include: part_static
,
flagged AS (
    SELECT t.TradeReportId, t.TraderId, t.SecurityID,
           t.TraderId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.traderId = t.TraderId) AS unknownTrader,
           t.SecurityID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.isin = t.SecurityID) AS unknownInstrument
    FROM trade_reports t
)
SELECT * FROM flagged WHERE unknownTrader OR unknownInstrument
