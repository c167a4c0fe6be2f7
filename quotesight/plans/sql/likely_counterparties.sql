WITH
-- include: part_parsed_rfqs
,
volumes AS (
    SELECT r.msg_offset, t.EntityId, CAST(sum(t.LastQty) AS BIGINT) AS volume, max(t.TradeDate) AS lastTradeDate
    FROM rfqs r JOIN trade_reports t
      ON t.SecurityID = r.isin AND t.EntityId <> r.entityId AND t.TradeDate BETWEEN r."asOf" - 365 AND r."asOf"
     AND trim(t.Side, E' \t\n\r') = CASE r.side WHEN 'B' THEN '2' WHEN 'S' THEN '1' END
    WHERE t.LastQty IS NOT NULL
    GROUP BY r.msg_offset, t.EntityId
    HAVING sum(t.LastQty) > 0
)
SELECT msg_offset, CAST(row_number() OVER (PARTITION BY msg_offset ORDER BY volume DESC, EntityId) AS INTEGER) AS rank,
       EntityId, volume, lastTradeDate
FROM volumes
QUALIFY rank <= 10
