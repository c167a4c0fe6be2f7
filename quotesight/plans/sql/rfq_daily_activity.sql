WITH
-- include: part_parsed_rfqs
SELECT CAST(timezone('UTC', received_at) AS DATE) AS "asOf",
       count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS rfqs,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejects,
       count(*) FILTER (WHERE reason IS NULL AND side_s = 'B') AS buyRequests,
       count(*) FILTER (WHERE reason IS NULL AND side_s = 'S') AS sellRequests,
       count(DISTINCT CASE WHEN reason IS NULL THEN trader_l END) AS traders,
       count(DISTINCT CASE WHEN reason IS NULL THEN isin_s END) AS instruments,
       CAST(coalesce(sum(CASE WHEN reason IS NULL THEN qty_l END), 0) AS BIGINT) AS requestedQuantity
FROM classified
GROUP BY ALL
