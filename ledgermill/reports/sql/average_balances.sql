-- Each account's mean, lowest and highest January balance.
-- uses: january_balances, report_days
SELECT account_rk, count(*) AS balance_days, avg(balance_out) AS avg_balance,
       avg(balance_out_rub) AS avg_balance_rub, min(balance_out) AS min_balance,
       max(balance_out) AS max_balance, first(on_date ORDER BY balance_out, on_date) AS min_date
FROM january_balances
WHERE balance_out IS NOT NULL AND on_date IN (FROM report_days) GROUP BY ALL
