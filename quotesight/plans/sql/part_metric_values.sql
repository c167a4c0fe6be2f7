-- One CTE per metric: (msg_offset, value) for every row of dated_rfqs, as a
-- plain left join of the RFQ with the trades of its scope and window.
m_avg AS (
    SELECT r.msg_offset, coalesce(avg(t.LastPx), 0.0) AS averageTradedPrice
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.SecurityID = r.isin AND t.LastPx IS NOT NULL
     AND t.TradeDate >= r."asOf" - 7 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_liq AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS instrumentLiquidity
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.SecurityID = r.isin AND t.LastQty IS NOT NULL
     AND t.TradeDate >= CAST(date_trunc('month', r."asOf") AS DATE) AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_today AS (
    SELECT r.msg_offset, count(t.TradeDate) AS tradesWithEntityToday
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.TradeDate = r."asOf"
    GROUP BY r.msg_offset
),
m_count_week AS (
    SELECT r.msg_offset, count(t.TradeDate) AS tradesWithEntityPastWeek
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin
     AND t.TradeDate > r."asOf" - 7 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_count_year AS (
    SELECT r.msg_offset, count(t.TradeDate) AS tradesWithEntityPastYear
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin
     AND t.TradeDate > CAST(r."asOf" - INTERVAL 12 MONTH AS DATE) AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
bias_week_sums AS (
    SELECT r.msg_offset,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS buy,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS nbuy,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS sell,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS nsell
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.LastQty IS NOT NULL
     AND t.TradeDate >= r."asOf" - 7 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_bias_week AS (
    SELECT msg_offset,
           CASE WHEN nbuy = 0 OR nsell = 0 OR sell = 0 THEN -1
                ELSE CAST(trunc(least(greatest(CAST(buy AS DOUBLE) * 100 / CAST(sell AS DOUBLE) + 0.5, -2147483648), 2147483647)) AS INTEGER)
           END AS tradeSideBiasWeek
    FROM bias_week_sums
),
bias_month_sums AS (
    SELECT r.msg_offset,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS buy,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '1' THEN t.LastQty END) AS nbuy,
           sum(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS sell,
           count(CASE WHEN trim(t.Side, E' \t\n\r') = '2' THEN t.LastQty END) AS nsell
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.LastQty IS NOT NULL
     AND t.TradeDate >= CAST(r."asOf" - INTERVAL 1 MONTH AS DATE) AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_bias_month AS (
    SELECT msg_offset,
           CASE WHEN nbuy = 0 OR nsell = 0 OR sell = 0 THEN -1
                ELSE CAST(trunc(least(greatest(CAST(buy AS DOUBLE) * 100 / CAST(sell AS DOUBLE) + 0.5, -2147483648), 2147483647)) AS INTEGER)
           END AS tradeSideBiasMonth
    FROM bias_month_sums
),
m_entity_week AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedWeekToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.TradeDate >= r."asOf" - 7 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_entity_month AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedMonthToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId
     AND t.TradeDate >= CAST(date_trunc('month', r."asOf") AS DATE) AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_entity_year AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedYearToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.EntityId = r.entityId AND t.TradeDate >= r."asOf" - 365 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_sec_week AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedSecWeekToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin
     AND t.TradeDate >= r."asOf" - 7 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_sec_month AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedSecMonthToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin
     AND t.TradeDate >= CAST(date_trunc('month', r."asOf") AS DATE) AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
m_sec_year AS (
    SELECT r.msg_offset, CAST(coalesce(sum(t.LastQty), 0) AS BIGINT) AS volumeTradedSecYearToDate
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin
     AND t.TradeDate >= CAST(date_trunc('year', r."asOf") AS DATE) AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
),
decorated AS (
    SELECT r.*, averageTradedPrice, instrumentLiquidity, tradesWithEntityToday, tradesWithEntityPastWeek,
           tradesWithEntityPastYear, tradeSideBiasWeek, tradeSideBiasMonth, volumeTradedWeekToDate,
           volumeTradedMonthToDate, volumeTradedYearToDate, volumeTradedSecWeekToDate,
           volumeTradedSecMonthToDate, volumeTradedSecYearToDate
    FROM dated_rfqs r
    JOIN m_avg USING (msg_offset) JOIN m_liq USING (msg_offset) JOIN m_today USING (msg_offset)
    JOIN m_count_week USING (msg_offset) JOIN m_count_year USING (msg_offset)
    JOIN m_bias_week USING (msg_offset) JOIN m_bias_month USING (msg_offset)
    JOIN m_entity_week USING (msg_offset) JOIN m_entity_month USING (msg_offset) JOIN m_entity_year USING (msg_offset)
    JOIN m_sec_week USING (msg_offset) JOIN m_sec_month USING (msg_offset) JOIN m_sec_year USING (msg_offset)
)
