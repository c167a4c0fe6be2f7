WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
reports AS (
    SELECT *, trim(Side, E' \t\n\r') AS way,
           CASE WHEN regexp_full_match(substr(TransactTime, 1, 8), '[0-9]{8}')
                THEN CAST(try_strptime(substr(TransactTime, 1, 8), '%Y%m%d') AS DATE) END AS reported
    FROM trade_reports
),
versions AS (SELECT * FROM (VALUES (true), (false)) v(known)),
asked AS (SELECT msg_offset, entityId AS entity, traderId AS trader, isin, "asOf" AS day, known FROM dated_rfqs, versions),
by_instrument AS (
    SELECT r.msg_offset, r.known,
           coalesce(avg(LastPx) FILTER (TradeDate >= day - 7), 0.0) AS averageTradedPrice,
           coalesce(sum(LastQty) FILTER (TradeDate >= date_trunc('month', day)), 0) AS instrumentLiquidity
    FROM asked r LEFT JOIN reports t ON t.SecurityID = r.isin AND TradeDate <= day AND (NOT known OR reported IS NULL OR reported <= day)
    GROUP BY ALL
),
by_entity AS (
    SELECT r.msg_offset, r.known,
           coalesce(sum(LastQty) FILTER (TradeDate >= day - 7), 0) AS volumeTradedWeekToDate,
           coalesce(sum(LastQty) FILTER (TradeDate >= date_trunc('month', day)), 0) AS volumeTradedMonthToDate,
           coalesce(sum(LastQty) FILTER (TradeDate >= day - 365), 0) AS volumeTradedYearToDate
    FROM asked r LEFT JOIN reports t ON t.EntityId = r.entity AND TradeDate <= day AND (NOT known OR reported IS NULL OR reported <= day)
    GROUP BY ALL
),
by_pair AS (
    SELECT r.msg_offset, r.known,
           count(TradeDate) FILTER (TradeDate = day) AS tradesWithEntityToday,
           count(TradeDate) FILTER (TradeDate > day - 7) AS tradesWithEntityPastWeek,
           count(TradeDate) FILTER (TradeDate > CAST(day - INTERVAL 12 MONTH AS DATE)) AS tradesWithEntityPastYear,
           sum(LastQty) FILTER (way = '1' AND TradeDate >= day - 7) AS week_buy, sum(LastQty) FILTER (way = '2' AND TradeDate >= day - 7) AS week_sell,
           sum(LastQty) FILTER (way = '1' AND TradeDate >= CAST(day - INTERVAL 1 MONTH AS DATE)) AS month_buy,
           sum(LastQty) FILTER (way = '2' AND TradeDate >= CAST(day - INTERVAL 1 MONTH AS DATE)) AS month_sell
    FROM asked r LEFT JOIN reports t ON t.EntityId = r.entity AND t.SecurityID = r.isin AND TradeDate <= day AND (NOT known OR reported IS NULL OR reported <= day)
    GROUP BY ALL
),
by_trader AS (
    SELECT r.msg_offset, r.known,
           coalesce(sum(LastQty) FILTER (TradeDate >= day - 7), 0) AS volumeTradedSecWeekToDate,
           coalesce(sum(LastQty) FILTER (TradeDate >= date_trunc('month', day)), 0) AS volumeTradedSecMonthToDate,
           coalesce(sum(LastQty) FILTER (TradeDate >= date_trunc('year', day)), 0) AS volumeTradedSecYearToDate
    FROM asked r LEFT JOIN reports t ON t.TraderId = r.trader AND t.SecurityID = r.isin AND TradeDate <= day AND (NOT known OR reported IS NULL OR reported <= day)
    GROUP BY ALL
),
biased AS (
    SELECT * EXCLUDE (week_buy, week_sell, month_buy, month_sell),
           CASE WHEN week_buy IS NULL OR coalesce(week_sell, 0) = 0 THEN -1
                ELSE trunc(least(greatest(CAST(week_buy AS DOUBLE) * 100 / week_sell + 0.5, -2147483648), 2147483647)) END AS tradeSideBiasWeek,
           CASE WHEN month_buy IS NULL OR coalesce(month_sell, 0) = 0 THEN -1
                ELSE trunc(least(greatest(CAST(month_buy AS DOUBLE) * 100 / month_sell + 0.5, -2147483648), 2147483647)) END AS tradeSideBiasMonth
    FROM by_pair
),
wide AS (
    SELECT msg_offset, known, CAST(COLUMNS(* EXCLUDE (msg_offset, known)) AS DOUBLE)
    FROM by_instrument JOIN by_entity USING (msg_offset, known) JOIN biased USING (msg_offset, known) JOIN by_trader USING (msg_offset, known)
),
long_values AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (msg_offset, known)) INTO NAME metric VALUE value)
SELECT msg_offset, r."asOf", k.metric, k.value AS knownValue, c.value AS currentValue
FROM long_values k JOIN long_values c USING (msg_offset, metric) JOIN dated_rfqs r USING (msg_offset)
WHERE k.known AND NOT c.known AND abs(k.value - c.value) > 1e-9 * greatest(abs(k.value), abs(c.value))
