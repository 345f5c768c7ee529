-- The supplied balances after their sound deliveries.
-- uses: checked_balances
SELECT * EXCLUDE (delivery_date, faulty)
FROM (FROM ft_balance_f
      UNION ALL BY NAME
      FROM checked_balances QUALIFY NOT bool_or(faulty) OVER (PARTITION BY delivery_date))
QUALIFY row_number() OVER (
    PARTITION BY on_date, account_rk ORDER BY delivery_date DESC NULLS LAST) = 1
