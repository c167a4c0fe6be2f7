-- Trade feed lines parsed with regular expressions: a reference for the
-- JSON-based loader. A line is one object when its trimmed text starts with
-- '{' and ends with '}' and every key is quoted; values are quoted strings,
-- bare numbers or null.
feed_text AS (
    SELECT line_no, file_name, line, trim(line, E' \t\n\r') AS t FROM trade_feed
),
feed_status AS (
    SELECT *,
        CASE WHEN line IS NULL OR t = '' THEN 'blank'
             WHEN NOT (t LIKE '{%}') OR regexp_matches(t, '[{,]\s*[A-Za-z_][A-Za-z0-9_]*\s*:') THEN 'rejected'
             ELSE 'loaded' END AS status
    FROM feed_text
),
feed_raw AS (
    SELECT line_no, status,
        regexp_extract(t, '[{,]\s*(?:''TraderId''|"TraderId")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS TraderId_raw,
        regexp_extract(t, '[{,]\s*(?:''EntityId''|"EntityId")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS EntityId_raw,
        regexp_extract(t, '[{,]\s*(?:''MsgType''|"MsgType")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS MsgType_raw,
        regexp_extract(t, '[{,]\s*(?:''TradeReportId''|"TradeReportId")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS TradeReportId_raw,
        regexp_extract(t, '[{,]\s*(?:''PreviouslyReported''|"PreviouslyReported")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS PreviouslyReported_raw,
        regexp_extract(t, '[{,]\s*(?:''SecurityID''|"SecurityID")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS SecurityID_raw,
        regexp_extract(t, '[{,]\s*(?:''SecurityIdSource''|"SecurityIdSource")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS SecurityIdSource_raw,
        regexp_extract(t, '[{,]\s*(?:''LastQty''|"LastQty")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS LastQty_raw,
        regexp_extract(t, '[{,]\s*(?:''TradeDate''|"TradeDate")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS TradeDate_raw,
        regexp_extract(t, '[{,]\s*(?:''LastPx''|"LastPx")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS LastPx_raw,
        regexp_extract(t, '[{,]\s*(?:''TransactTime''|"TransactTime")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS TransactTime_raw,
        regexp_extract(t, '[{,]\s*(?:''NoSides''|"NoSides")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS NoSides_raw,
        regexp_extract(t, '[{,]\s*(?:''Side''|"Side")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS Side_raw,
        regexp_extract(t, '[{,]\s*(?:''OrderID''|"OrderID")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS OrderID_raw,
        regexp_extract(t, '[{,]\s*(?:''Currency''|"Currency")\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS Currency_raw
    FROM feed_status
),
feed_unquoted AS (
    SELECT line_no, status,
        CASE WHEN TraderId_raw = '' OR TraderId_raw = 'null' THEN NULL WHEN TraderId_raw[1] IN ('''', '"') THEN TraderId_raw[2:-2] ELSE TraderId_raw END AS TraderId_s,
        CASE WHEN EntityId_raw = '' OR EntityId_raw = 'null' THEN NULL WHEN EntityId_raw[1] IN ('''', '"') THEN EntityId_raw[2:-2] ELSE EntityId_raw END AS EntityId_s,
        CASE WHEN MsgType_raw = '' OR MsgType_raw = 'null' THEN NULL WHEN MsgType_raw[1] IN ('''', '"') THEN MsgType_raw[2:-2] ELSE MsgType_raw END AS MsgType_s,
        CASE WHEN TradeReportId_raw = '' OR TradeReportId_raw = 'null' THEN NULL WHEN TradeReportId_raw[1] IN ('''', '"') THEN TradeReportId_raw[2:-2] ELSE TradeReportId_raw END AS TradeReportId_s,
        CASE WHEN PreviouslyReported_raw = '' OR PreviouslyReported_raw = 'null' THEN NULL WHEN PreviouslyReported_raw[1] IN ('''', '"') THEN PreviouslyReported_raw[2:-2] ELSE PreviouslyReported_raw END AS PreviouslyReported_s,
        CASE WHEN SecurityID_raw = '' OR SecurityID_raw = 'null' THEN NULL WHEN SecurityID_raw[1] IN ('''', '"') THEN SecurityID_raw[2:-2] ELSE SecurityID_raw END AS SecurityID_s,
        CASE WHEN SecurityIdSource_raw = '' OR SecurityIdSource_raw = 'null' THEN NULL WHEN SecurityIdSource_raw[1] IN ('''', '"') THEN SecurityIdSource_raw[2:-2] ELSE SecurityIdSource_raw END AS SecurityIdSource_s,
        CASE WHEN LastQty_raw = '' OR LastQty_raw = 'null' THEN NULL WHEN LastQty_raw[1] IN ('''', '"') THEN LastQty_raw[2:-2] ELSE LastQty_raw END AS LastQty_s,
        CASE WHEN TradeDate_raw = '' OR TradeDate_raw = 'null' THEN NULL WHEN TradeDate_raw[1] IN ('''', '"') THEN TradeDate_raw[2:-2] ELSE TradeDate_raw END AS TradeDate_s,
        CASE WHEN LastPx_raw = '' OR LastPx_raw = 'null' THEN NULL WHEN LastPx_raw[1] IN ('''', '"') THEN LastPx_raw[2:-2] ELSE LastPx_raw END AS LastPx_s,
        CASE WHEN TransactTime_raw = '' OR TransactTime_raw = 'null' THEN NULL WHEN TransactTime_raw[1] IN ('''', '"') THEN TransactTime_raw[2:-2] ELSE TransactTime_raw END AS TransactTime_s,
        CASE WHEN NoSides_raw = '' OR NoSides_raw = 'null' THEN NULL WHEN NoSides_raw[1] IN ('''', '"') THEN NoSides_raw[2:-2] ELSE NoSides_raw END AS NoSides_s,
        CASE WHEN Side_raw = '' OR Side_raw = 'null' THEN NULL WHEN Side_raw[1] IN ('''', '"') THEN Side_raw[2:-2] ELSE Side_raw END AS Side_s,
        CASE WHEN OrderID_raw = '' OR OrderID_raw = 'null' THEN NULL WHEN OrderID_raw[1] IN ('''', '"') THEN OrderID_raw[2:-2] ELSE OrderID_raw END AS OrderID_s,
        CASE WHEN Currency_raw = '' OR Currency_raw = 'null' THEN NULL WHEN Currency_raw[1] IN ('''', '"') THEN Currency_raw[2:-2] ELSE Currency_raw END AS Currency_s
    FROM feed_raw
),
loaded_trades AS (
    SELECT line_no,
        CASE WHEN regexp_full_match(TraderId_s, '-?[0-9]+') THEN TRY_CAST(TraderId_s AS BIGINT) END AS TraderId,
        CASE WHEN regexp_full_match(EntityId_s, '-?[0-9]+') THEN TRY_CAST(EntityId_s AS BIGINT) END AS EntityId,
        MsgType_s AS MsgType,
        CASE WHEN regexp_full_match(TradeReportId_s, '-?[0-9]+') THEN TRY_CAST(TradeReportId_s AS BIGINT) END AS TradeReportId,
        PreviouslyReported_s AS PreviouslyReported,
        SecurityID_s AS SecurityID,
        SecurityIdSource_s AS SecurityIdSource,
        CASE WHEN regexp_full_match(LastQty_s, '-?[0-9]+') THEN TRY_CAST(LastQty_s AS BIGINT) END AS LastQty,
        CASE WHEN regexp_full_match(TradeDate_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TradeDate_s AS DATE) END AS TradeDate,
        CASE WHEN regexp_full_match(LastPx_s, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(LastPx_s AS DOUBLE) END AS LastPx,
        TransactTime_s AS TransactTime,
        NoSides_s AS NoSides,
        Side_s AS Side,
        CASE WHEN regexp_full_match(OrderID_s, '-?[0-9]+') THEN TRY_CAST(OrderID_s AS BIGINT) END AS OrderID,
        Currency_s AS Currency
    FROM feed_unquoted
    WHERE status = 'loaded'
)