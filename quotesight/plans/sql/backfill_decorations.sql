WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT * FROM decorated WHERE "asOf" BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
