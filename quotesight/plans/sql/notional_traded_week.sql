WITH
-- include: part_parsed_rfqs
,
rates AS (
    SELECT currency, rate_date, arg_max(eur_rate, rate_no) AS rate
    FROM fx_rates WHERE eur_rate IS NOT NULL GROUP BY currency, rate_date
),
priced AS (
    SELECT t.TraderId, t.SecurityID, t.TradeDate, t.LastQty, t.LastPx, x.rate
    FROM (SELECT *, upper(trim(Currency, E' \t\n\r')) AS code FROM trade_reports) t
    ASOF LEFT JOIN rates x ON x.currency = t.code AND t.TradeDate >= x.rate_date
    WHERE t.LastQty IS NOT NULL AND t.LastPx IS NOT NULL
)
SELECT r.msg_offset, r."asOf", coalesce(sum(CAST(t.LastQty AS DOUBLE) * t.LastPx * t.rate), 0.0) AS notionalTradedWeek,
       count(*) FILTER (WHERE t.LastQty IS NOT NULL AND t.rate IS NULL) AS unconvertedTrades
FROM rfqs r LEFT JOIN priced t
  ON t.TraderId = r.traderId AND t.SecurityID = r.isin AND t.TradeDate BETWEEN r."asOf" - 7 AND r."asOf"
GROUP BY r.msg_offset, r."asOf"
