-- January's opening balance, turnover and closing balance in roubles per account of the mart.
-- uses: january_balances, january_turnover
SELECT *
FROM (SELECT account_rk, max(balance_out_rub) FILTER (on_date = DATE '2017-12-31') AS opening,
             max(balance_out_rub) FILTER (on_date = DATE '2018-01-31') AS closing
      FROM january_balances GROUP BY ALL)
JOIN md_account_d USING (account_rk)
LEFT JOIN (SELECT account_rk, sum(debet_amount_rub) AS debits, sum(credit_amount_rub) AS credits
           FROM january_turnover GROUP BY ALL) USING (account_rk)
