-- The account versions after their sound deliveries.
-- uses: checked_accounts
SELECT * EXCLUDE (delivery_date, incomplete, faulty)
FROM (FROM md_account_d
      UNION ALL BY NAME
      FROM checked_accounts QUALIFY NOT bool_or(faulty) OVER (PARTITION BY delivery_date))
QUALIFY row_number() OVER (
    PARTITION BY data_actual_date, account_rk ORDER BY delivery_date DESC NULLS LAST) = 1
