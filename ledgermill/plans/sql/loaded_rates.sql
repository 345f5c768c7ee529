-- The exchange rates after their sound deliveries.
-- uses: checked_rates
SELECT * EXCLUDE (delivery_date, faulty)
FROM (FROM md_exchange_rate_d
      UNION ALL BY NAME
      FROM checked_rates QUALIFY NOT bool_or(faulty) OVER (PARTITION BY delivery_date))
QUALIFY row_number() OVER (
    PARTITION BY data_actual_date, currency_rk ORDER BY delivery_date DESC NULLS LAST) = 1
