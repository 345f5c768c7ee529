-- The staged cells that reject a load or are cut.
-- uses: readable_dates
WITH cells AS (
    SELECT 'stg_posting' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_posting)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
    UNION ALL
    SELECT 'stg_balance', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_balance)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
    UNION ALL
    SELECT 'stg_account', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_account)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
    UNION ALL
    SELECT 'stg_exchange_rate', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_exchange_rate)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
    UNION ALL
    SELECT 'stg_ledger_account', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_ledger_account)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
), lengths(column_name, allowed) AS (
    VALUES ('account_number', 20), ('char_type', 1), ('currency_code', 3), ('code_iso_num', 3),
           ('chapter_name', 16), ('section_name', 22), ('subsection_name', 21),
           ('ledger1_account_name', 47), ('ledger_account_name', 153), ('characteristic', 1)
), judged AS (
    SELECT *, CASE
        WHEN cell IS NULL AND (
            table_name = 'stg_account'
            OR (table_name = 'stg_exchange_rate' AND column_name = 'currency_rk')
            OR column_name IN ('oper_date', 'credit_account_rk', 'debet_account_rk', 'on_date',
                               'account_rk', 'data_actual_date', 'ledger_account', 'start_date')
        ) THEN 'required_null'
        WHEN column_name LIKE '%date' AND trim(cell) NOT IN (SELECT written FROM readable_dates)
            THEN 'bad_date'
        WHEN length(rtrim(cell)) > allowed
            THEN if(column_name = 'ledger_account_name', 'too_long', 'cut')
    END AS rule
    FROM cells LEFT JOIN lengths USING (column_name)
)
SELECT table_name, delivery_date::DATE AS delivery_date, column_name, rule, count(*) AS cells,
       rule <> 'cut' AS rejects_load
FROM judged WHERE rule IS NOT NULL GROUP BY ALL
