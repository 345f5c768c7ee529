-- The turnover mart for January.
-- uses: all_turnover, report_days
SELECT * FROM all_turnover WHERE on_date IN (FROM report_days)
