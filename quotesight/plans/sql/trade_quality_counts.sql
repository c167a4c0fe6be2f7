WITH t AS (SELECT * FROM trade_reports),
distinct_rows AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM t))
SELECT 'null_trader' AS defect, count(*) FILTER (WHERE TraderId IS NULL) AS rowCount FROM t
UNION ALL SELECT 'null_entity', count(*) FILTER (WHERE EntityId IS NULL) FROM t
UNION ALL SELECT 'null_isin', count(*) FILTER (WHERE SecurityID IS NULL) FROM t
UNION ALL SELECT 'null_trade_date', count(*) FILTER (WHERE TradeDate IS NULL) FROM t
UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE LastQty IS NULL) FROM t
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE LastPx IS NULL) FROM t
UNION ALL SELECT 'unknown_side', count(*) FILTER (WHERE Side IS NULL OR trim(Side, E' \t\n\r') NOT IN ('1', '2')) FROM t
UNION ALL SELECT 'nonpositive_quantity', count(*) FILTER (WHERE LastQty <= 0) FROM t
UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE LastPx < 0) FROM t
UNION ALL SELECT 'rereport', count(*) FILTER (WHERE PreviouslyReported = 'Y') FROM t
UNION ALL SELECT 'late_report', count(*) FILTER (
    WHERE regexp_full_match(substr(TransactTime, 1, 8), '[0-9]{8}')
      AND TRY_CAST(strptime(substr(TransactTime, 1, 8), '%Y%m%d') AS DATE) > TradeDate) FROM t
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM t) - (SELECT n FROM distinct_rows)
