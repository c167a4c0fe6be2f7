WITH
-- include: part_parsed_rfqs
,
ticks AS (
    SELECT SecurityID, try_strptime(TransactTime, '%Y%m%d-%H:%M:%S') AS ts, avg(LastPx) AS px
    FROM trade_reports
    WHERE LastPx IS NOT NULL AND regexp_full_match(TransactTime, '[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
    GROUP BY ALL
    HAVING ts IS NOT NULL
),
asked AS (SELECT r.msg_offset, r.isin, r.side, timezone('UTC', m.received_at) AS ts FROM rfqs r JOIN rfq_messages m USING (msg_offset)),
prices AS (
    SELECT a.msg_offset, a.side,
           arg_max(px, t.ts) FILTER (t.ts <= a.ts) AS arrivalPrice,
           arg_max(px, t.ts) FILTER (t.ts > a.ts AND t.ts <= a.ts + INTERVAL 24 HOUR) AS dayPrice,
           arg_max(px, t.ts) FILTER (t.ts > a.ts AND t.ts <= a.ts + INTERVAL 168 HOUR) AS weekPrice
    FROM asked a LEFT JOIN ticks t ON t.SecurityID = a.isin
    GROUP BY ALL
),
ways AS (SELECT *, CASE side WHEN 'B' THEN 1 WHEN 'S' THEN -1 END AS way FROM prices)
SELECT msg_offset, arrivalPrice, dayPrice, weekPrice,
       CASE WHEN arrivalPrice <> 0 THEN round(way * (dayPrice - arrivalPrice) / arrivalPrice * 10000, 4) END AS dayMarkoutBp,
       CASE WHEN arrivalPrice <> 0 THEN round(way * (weekPrice - arrivalPrice) / arrivalPrice * 10000, 4) END AS weekMarkoutBp
FROM ways
