WITH
-- include: part_parsed_rfqs
,
-- include: part_static
SELECT r.msg_offset, r.isin,
       EXISTS (SELECT 1 FROM trade_reports t WHERE t.SecurityID = r.isin) AS tradedEver
FROM rfqs r
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.isin = r.isin)
