-- The static files split at every comma (quotes have no special meaning).
counterparty_fields AS (
    SELECT line_no, line, string_split(line, ',') AS f FROM counterparty_csv
),
counterparty_classified AS (
    SELECT line_no, line,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS traderId,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS entityId,
           trim(line, E' \t\n\r') = '' AS blank,
           starts_with(line, 'traderId') AS header
    FROM counterparty_fields
),
counterparties AS (
    SELECT line_no, traderId, entityId FROM counterparty_classified
    WHERE NOT blank AND NOT header AND traderId IS NOT NULL AND entityId IS NOT NULL
),
instruments AS (
    SELECT line_no, f[1] AS isin, CAST(f[10] AS DOUBLE) AS price
    FROM (SELECT line_no, string_split(line, ',') AS f FROM instrument_csv)
    WHERE len(f) >= 10 AND regexp_full_match(f[10], '[0-9]+(\.[0-9]+)?')
)
