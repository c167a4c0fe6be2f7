-- The legacy values: as the metric CTEs, with no upper date bound, "today"
-- meaning later than asOf, liquidity from 1 February in October to December,
-- 0.05 added to the monthly bias and Java-style saturation on a zero divisor.
legacy_m_avg AS (
    SELECT r.msg_offset, coalesce(avg(t.LastPx), 0.0) AS averageTradedPrice
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.SecurityID = r.isin AND t.LastPx IS NOT NULL
     AND t.TradeDate >= r."asOf" - 7
    GROUP BY r.msg_offset
),
legacy_m_liq AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS instrumentLiquidity
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.SecurityID = r.isin AND t.LastQty IS NOT NULL
     AND t.TradeDate >= CASE WHEN month(r."asOf") >= 10 THEN make_date(year(r."asOf"), 2, 1)
                              ELSE CAST(date_trunc('month', r."asOf") AS DATE) END
    GROUP BY r.msg_offset
),
legacy_m_today AS (
    SELECT r.msg_offset, count(t.TradeDate) AS tradesWithEntityToday
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.TradeDate > r."asOf"
    GROUP BY r.msg_offset
),
legacy_m_count_week AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS tradesWithEntityPastWeek
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.TradeDate >= r."asOf" - 7
    GROUP BY r.msg_offset
),
legacy_m_count_year AS (
    SELECT r.msg_offset, count(t.TradeDate) AS tradesWithEntityPastYear
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin
     AND t.TradeDate > CAST(r."asOf" - INTERVAL 12 MONTH AS DATE)
    GROUP BY r.msg_offset
),
legacy_bias_week_sums AS (
    SELECT r.msg_offset,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS buy,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS nbuy,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS sell,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS nsell
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.LastQty IS NOT NULL
     AND t.TradeDate >= r."asOf" - 7
    GROUP BY r.msg_offset
),
legacy_m_bias_week AS (
    SELECT msg_offset,
           CASE WHEN nbuy = 0 OR nsell = 0 THEN -1
                WHEN sell = 0 THEN CASE WHEN buy > 0 THEN 2147483647 WHEN buy < 0 THEN -2147483648 ELSE 0 END
                ELSE CAST(trunc(least(greatest(CAST(buy AS DOUBLE) * 100 / CAST(sell AS DOUBLE) + 0.5, -2147483648), 2147483647)) AS INTEGER)
           END AS tradeSideBiasWeek
    FROM legacy_bias_week_sums
),
legacy_bias_month_sums AS (
    SELECT r.msg_offset,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS buy,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS nbuy,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS sell,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS nsell
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.LastQty IS NOT NULL
     AND t.TradeDate >= CAST(r."asOf" - INTERVAL 1 MONTH AS DATE)
    GROUP BY r.msg_offset
),
legacy_m_bias_month AS (
    SELECT msg_offset,
           CASE WHEN nbuy = 0 OR nsell = 0 THEN -1
                WHEN sell = 0 THEN CASE WHEN buy > 0 THEN 2147483647 WHEN buy < 0 THEN -2147483648 ELSE 0 END
                ELSE CAST(trunc(least(greatest(CAST(buy AS DOUBLE) * 100 / CAST(sell AS DOUBLE) + 0.05, -2147483648), 2147483647)) AS INTEGER)
           END AS tradeSideBiasMonth
    FROM legacy_bias_month_sums
),
legacy_m_entity_week AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedWeekToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.TradeDate >= r."asOf" - 7
    GROUP BY r.msg_offset
),
legacy_m_entity_month AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedMonthToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId
     AND t.TradeDate >= CAST(date_trunc('month', r."asOf") AS DATE)
    GROUP BY r.msg_offset
),
legacy_m_entity_year AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedYearToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.TradeDate >= r."asOf" - 365
    GROUP BY r.msg_offset
),
legacy_m_sec_week AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedSecWeekToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin
     AND t.TradeDate >= r."asOf" - 7
    GROUP BY r.msg_offset
),
legacy_m_sec_month AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedSecMonthToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin
     AND t.TradeDate >= CAST(date_trunc('month', r."asOf") AS DATE)
    GROUP BY r.msg_offset
),
legacy_m_sec_year AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedSecYearToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin
     AND t.TradeDate >= CAST(date_trunc('year', r."asOf") AS DATE)
    GROUP BY r.msg_offset
),
legacy_decorated AS (
    SELECT r.*, averageTradedPrice, instrumentLiquidity, tradesWithEntityToday, tradesWithEntityPastWeek,
           tradesWithEntityPastYear, tradeSideBiasWeek, tradeSideBiasMonth,
           volumeTradedMonthToDate, volumeTradedYearToDate, volumeTradedSecWeekToDate,
           volumeTradedSecMonthToDate, volumeTradedSecYearToDate
    FROM dated_rfqs r
    JOIN legacy_m_avg USING (msg_offset) JOIN legacy_m_liq USING (msg_offset) JOIN legacy_m_today USING (msg_offset)
    JOIN legacy_m_count_week USING (msg_offset) JOIN legacy_m_count_year USING (msg_offset)
    JOIN legacy_m_bias_week USING (msg_offset) JOIN legacy_m_bias_month USING (msg_offset)
    JOIN legacy_m_entity_month USING (msg_offset) JOIN legacy_m_entity_year USING (msg_offset)
    JOIN legacy_m_sec_week USING (msg_offset) JOIN legacy_m_sec_month USING (msg_offset) JOIN legacy_m_sec_year USING (msg_offset)
)
