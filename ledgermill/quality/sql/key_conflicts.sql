-- The keys that one delivery supplies in several variants.
-- uses: readable_dates
WITH staged AS (
    SELECT 'stg_balance' AS table_name, delivery_date, account_rk AS key_id, on_date AS key_text,
           s::VARCHAR AS whole_row
    FROM stg_balance AS s
    UNION ALL
    SELECT 'stg_account', delivery_date, account_rk, data_actual_date, s::VARCHAR
    FROM stg_account AS s
    UNION ALL
    SELECT 'stg_exchange_rate', delivery_date, currency_rk, data_actual_date, s::VARCHAR
    FROM stg_exchange_rate AS s
    UNION ALL
    SELECT 'stg_ledger_account', delivery_date, ledger_account, start_date, s::VARCHAR
    FROM stg_ledger_account AS s
)
SELECT table_name, delivery_date, key_id, day AS key_date,
       count(*) AS staged_rows, count(DISTINCT whole_row) AS variants
FROM staged JOIN readable_dates ON written = trim(key_text)
WHERE key_id IS NOT NULL
GROUP BY ALL HAVING variants > 1
