-- The versions of the three histories that cover at least one day.
SELECT table_name, key_rk, data_actual_date AS first_day, data_actual_end_date AS last_day
FROM (SELECT 'md_account_d' AS table_name, account_rk AS key_rk, * FROM md_account_d
      UNION ALL BY NAME
      SELECT 'md_currency_d' AS table_name, currency_rk AS key_rk, * FROM md_currency_d
      UNION ALL BY NAME
      SELECT 'md_exchange_rate_d' AS table_name, currency_rk AS key_rk, * FROM md_exchange_rate_d)
WHERE first_day <= last_day
