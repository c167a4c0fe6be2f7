-- Written and read back, the archive is unchanged: every row, repeats included.
SELECT * FROM trade_reports
