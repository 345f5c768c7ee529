-- The turnover mart for one day.
-- uses: all_turnover
SELECT * FROM all_turnover WHERE on_date = DATE '2018-01-15'
