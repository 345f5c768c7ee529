-- The accounts open at the end of January without a posting in its last thirty days.
-- uses: legs
SELECT account_rk, last_posting_date, (DATE '2018-01-31' - last_posting_date)::INT AS idle_days,
       last_balance
FROM (SELECT DISTINCT account_rk FROM md_account_d
      WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date)
LEFT JOIN (SELECT account_rk, max(oper_date) AS last_posting_date
           FROM legs WHERE oper_date <= DATE '2018-01-31' GROUP BY ALL) USING (account_rk)
LEFT JOIN (SELECT account_rk, arg_max_null(balance_out, on_date) AS last_balance
           FROM ft_balance_f WHERE on_date <= DATE '2018-01-31' GROUP BY ALL) USING (account_rk)
WHERE last_posting_date IS NULL OR last_posting_date < DATE '2018-01-02'
