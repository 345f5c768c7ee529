-- Every leg once per combination of account version, currency version and rate in force.
-- uses: legs
SELECT oper_date, side, account_rk, account_number, a.currency_rk, amount,
       coalesce(reduced_cource, 1) AS rate,
       round((credit + debet)::DECIMAL(23, 8) * rate::VARCHAR::DECIMAL(15, 10), 8)::DECIMAL(23, 8)
           AS amount_rub
FROM legs
JOIN md_account_d AS a USING (account_rk)
JOIN md_currency_d AS c USING (currency_rk)
LEFT JOIN md_exchange_rate_d AS r
  ON r.currency_rk = a.currency_rk AND oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  AND oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
