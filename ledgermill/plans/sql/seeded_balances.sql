-- The balance mart as created from the supplied balances.
-- uses: usable_accounts
SELECT on_date, account_rk, balance_out, balance_out * coalesce((
    SELECT reduced_cource FROM md_exchange_rate_d AS r
    WHERE r.currency_rk = a.currency_rk
      AND on_date BETWEEN r.data_actual_date AND r.data_actual_end_date), 1) AS balance_out_rub
FROM ft_balance_f JOIN usable_accounts AS a USING (account_rk)
WHERE EXISTS (
    FROM md_currency_d AS c
    WHERE c.currency_rk = a.currency_rk
      AND on_date BETWEEN c.data_actual_date AND c.data_actual_end_date)
