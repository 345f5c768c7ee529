-- The foreign-currency legs without a rate, per day and currency.
-- uses: legs, posting_day_accounts
WITH days AS (
    SELECT oper_date, currency_rk, count(*) AS legs, count(DISTINCT account_rk) AS accounts,
           coalesce(sum(abs(credit + debet)), 0)::DECIMAL(28, 8) AS amount
    FROM legs JOIN posting_day_accounts USING (oper_date, account_rk)
    GROUP BY ALL
)
SELECT oper_date, d.currency_rk, if(count(r.currency_rk) = 0, 'no_rate', 'null_rate') AS reason,
       d.legs, accounts, amount
FROM days AS d
JOIN md_currency_d AS c
  ON c.currency_rk = d.currency_rk AND oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
LEFT JOIN md_exchange_rate_d AS r
  ON r.currency_rk = d.currency_rk AND oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
GROUP BY ALL
HAVING arg_max_null(c.currency_code, c.data_actual_date) IS DISTINCT FROM '643'
   AND bool_or(r.reduced_cource IS NULL)
