WITH
-- include: part_parsed_rfqs
,
dated_rfqs AS (SELECT * REPLACE (DATE '2025-06-30' AS "asOf") FROM rfqs),
-- include: part_metric_values
SELECT * FROM decorated
