WITH
-- include: part_parsed_rfqs
SELECT DISTINCT "asOf",
       "asOf" - 7 AS weekAgo,
       CAST("asOf" - INTERVAL 1 MONTH AS DATE) AS monthAgo,
       CAST("asOf" - INTERVAL 12 MONTH AS DATE) AS yearAgo,
       "asOf" - 365 AS days365Ago,
       CAST(date_trunc('month', "asOf") AS DATE) AS monthStart,
       CAST(date_trunc('year', "asOf") AS DATE) AS yearStart
FROM rfqs
