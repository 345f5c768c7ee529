-- The supplied balances that rolling January replaces by another value.
-- uses: january_balances
SELECT on_date, account_rk, s.balance_out AS supplied, m.balance_out AS rolled,
       (supplied::VARCHAR::DECIMAL(28, 8) - rolled::VARCHAR::DECIMAL(28, 8))::DECIMAL(28, 8)
           AS difference
FROM ft_balance_f AS s JOIN january_balances AS m USING (on_date, account_rk)
WHERE supplied IS DISTINCT FROM rolled
