-- Valid RFQ messages, parsed with regular expressions: a reference for the
-- JSON-based parser. A message is one object: trimmed text starting with '{'
-- and ending with '}', each key quoted with either quote or bare, each value a
-- quoted string, a bare number or null.
messages_text AS (
    SELECT msg_offset, received_at, value, trim(value, E' \t\n\r') AS t
    FROM rfq_messages
),
raw_fields AS (
    SELECT
        msg_offset, received_at, value, t,
        regexp_extract(t, '[{,]\s*(?:''id''|"id"|id)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS id_raw,
        regexp_extract(t, '[{,]\s*(?:''instrumentId''|"instrumentId"|instrumentId)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS isin_raw,
        regexp_extract(t, '[{,]\s*(?:''traderId''|"traderId"|traderId)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS trader_raw,
        regexp_extract(t, '[{,]\s*(?:''entityId''|"entityId"|entityId)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS entity_raw,
        regexp_extract(t, '[{,]\s*(?:''qty''|"qty"|qty)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS qty_raw,
        regexp_extract(t, '[{,]\s*(?:''price''|"price"|price)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS price_raw,
        regexp_extract(t, '[{,]\s*(?:''side''|"side"|side)\s*:\s*(''[^'']*''|"[^"]*"|[^,}\s]+)', 1) AS side_raw
    FROM messages_text
),
unquoted AS (
    SELECT
        msg_offset, received_at, value, t,
        CASE WHEN id_raw = '' OR id_raw = 'null' THEN NULL WHEN id_raw[1] IN ('''', '"') THEN id_raw[2:-2] ELSE id_raw END AS id_s,
        CASE WHEN isin_raw = '' OR isin_raw = 'null' THEN NULL WHEN isin_raw[1] IN ('''', '"') THEN isin_raw[2:-2] ELSE isin_raw END AS isin_s,
        CASE WHEN trader_raw = '' OR trader_raw = 'null' THEN NULL WHEN trader_raw[1] IN ('''', '"') THEN trader_raw[2:-2] ELSE trader_raw END AS trader_s,
        CASE WHEN entity_raw = '' OR entity_raw = 'null' THEN NULL WHEN entity_raw[1] IN ('''', '"') THEN entity_raw[2:-2] ELSE entity_raw END AS entity_s,
        CASE WHEN qty_raw = '' OR qty_raw = 'null' THEN NULL WHEN qty_raw[1] IN ('''', '"') THEN qty_raw[2:-2] ELSE qty_raw END AS qty_s,
        CASE WHEN price_raw = '' OR price_raw = 'null' THEN NULL WHEN price_raw[1] IN ('''', '"') THEN price_raw[2:-2] ELSE price_raw END AS price_s,
        CASE WHEN side_raw = '' OR side_raw = 'null' THEN NULL WHEN side_raw[1] IN ('''', '"') THEN side_raw[2:-2] ELSE side_raw END AS side_s
    FROM raw_fields
),
typed AS (
    SELECT
        msg_offset, received_at, value, t, id_s, isin_s, side_s,
        CASE WHEN regexp_full_match(trader_s, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(trader_s AS DECIMAL(38, 18))) AS BIGINT) END AS trader_l,
        CASE WHEN regexp_full_match(entity_s, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(entity_s AS DECIMAL(38, 18))) AS BIGINT) END AS entity_l,
        CASE WHEN regexp_full_match(qty_s, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(qty_s AS DECIMAL(38, 18))) AS BIGINT) END AS qty_l,
        CASE WHEN regexp_full_match(price_s, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(price_s AS DOUBLE) END AS price_d,
        trader_s, entity_s, qty_s, price_s
    FROM unquoted
),
classified AS (
    SELECT *,
        CASE
            WHEN value IS NULL OR t = '' THEN 'blank'
            WHEN NOT (t LIKE '{%}') THEN 'malformed'
            WHEN id_s IS NULL OR isin_s IS NULL OR trader_s IS NULL OR entity_s IS NULL
                 OR qty_s IS NULL OR price_s IS NULL OR side_s IS NULL THEN 'missing_field'
            WHEN trader_l IS NULL OR entity_l IS NULL OR qty_l IS NULL OR price_d IS NULL THEN 'bad_number'
        END AS reason
    FROM typed
),
rfqs AS (
    SELECT msg_offset, id_s AS id, isin_s AS isin, trader_l AS traderId, entity_l AS entityId,
           qty_l AS quantity, price_d AS price, side_s AS side,
           CAST(timezone('UTC', received_at) AS DATE) AS "asOf"
    FROM classified
    WHERE reason IS NULL
)
