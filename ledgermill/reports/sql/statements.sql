-- One line per account and January day with both turnover and a balance.
-- uses: january_balances, january_turnover
SELECT account_rk, account_number,
       (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS line_no,
       on_date, opening_balance, coalesce(debet_amount, 0) AS debet_amount,
       coalesce(credit_amount, 0) AS credit_amount, balance_out AS closing_balance
FROM (SELECT *, lag(balance_out) OVER (PARTITION BY account_rk ORDER BY on_date) AS opening_balance
      FROM january_balances)
JOIN january_turnover USING (on_date, account_rk)
JOIN md_account_d USING (account_rk)
