-- Active less passive balances per January day and currency.
-- uses: january_balances, usable_accounts, report_days
SELECT on_date, currency_rk, count(*) AS accounts,
       coalesce(fsum(balance_out) FILTER (sign = 1), 0) AS active_balance,
       coalesce(fsum(balance_out) FILTER (sign = -1), 0) AS passive_balance,
       coalesce(fsum(sign * balance_out), 0) AS net_position,
       coalesce(fsum(sign * balance_out_rub), 0) AS net_position_rub
FROM january_balances JOIN usable_accounts USING (account_rk)
WHERE on_date IN (FROM report_days) GROUP BY ALL
