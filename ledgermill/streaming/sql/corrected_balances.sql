-- The supplied balances with each key's newest readable correction.
-- uses: checked_balances
SELECT * EXCLUDE (faulty)
FROM (FROM ft_balance_f UNION ALL BY NAME FROM checked_balances)
WHERE on_date IS NOT NULL AND account_rk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY on_date, account_rk
    ORDER BY delivery_date DESC NULLS LAST, balance_out DESC NULLS LAST, currency_rk DESC NULLS LAST
) = 1
