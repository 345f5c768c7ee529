-- The turnover rows without a balance, per account and reason.
-- uses: january_turnover, january_balances, unusable_accounts
WITH missing AS (
    SELECT account_rk, on_date, CASE
        WHEN account_rk IN (SELECT account_rk FROM unusable_accounts) THEN 'ambiguous_account'
        WHEN EXISTS (
            FROM january_balances AS b WHERE b.account_rk = t.account_rk AND b.on_date < t.on_date
        ) THEN 'currency_lapsed'
        ELSE 'no_earlier_balance'
    END AS reason
    FROM january_turnover AS t ANTI JOIN january_balances USING (on_date, account_rk)
)
SELECT account_rk, reason, count(*) AS missing_days, min(on_date) AS first_day,
       max(on_date) AS last_day
FROM missing GROUP BY ALL
