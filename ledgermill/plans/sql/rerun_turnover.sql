-- January's turnover mart after a second run on reloaded postings.
-- uses: turnover_scenarios, report_days
SELECT * EXCLUDE (scenario), scenario = 'stored' AS stale
FROM turnover_scenarios
WHERE scenario <> 'new rates' AND on_date IN (FROM report_days)
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY scenario = 'stored') = 1
