-- The unbroken runs of January days with a negative balance.
-- uses: january_balances, report_days
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*)::INT AS spell_days,
       min(balance_out) AS lowest_balance, max(on_date) = DATE '2018-01-31' AS still_open
FROM (SELECT *, day(on_date) - row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS spell
      FROM january_balances WHERE balance_out < 0 AND on_date IN (FROM report_days))
GROUP BY account_rk, spell
