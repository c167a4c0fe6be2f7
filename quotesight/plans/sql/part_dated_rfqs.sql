-- RFQs dated by arrival.
dated_rfqs AS (SELECT * FROM rfqs)
