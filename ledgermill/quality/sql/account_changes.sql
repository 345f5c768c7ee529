-- What each complete staged account version would do to the stored table.
-- uses: checked_accounts
WITH compared AS (
    SELECT delivery_date, account_rk, data_actual_date, a.char_type IS NULL AS is_new, concat_ws(',',
        if(s.account_number <> a.account_number, 'account_number', NULL),
        if(s.char_type <> a.char_type, 'char_type', NULL),
        if(s.currency_code <> a.currency_code, 'currency_code', NULL),
        if(s.currency_rk <> a.currency_rk, 'currency_rk', NULL),
        if(s.data_actual_end_date <> a.data_actual_end_date, 'data_actual_end_date', NULL)
    ) AS changed_columns
    FROM checked_accounts AS s LEFT JOIN md_account_d AS a USING (account_rk, data_actual_date)
    WHERE NOT incomplete
)
SELECT delivery_date, account_rk, data_actual_date,
       CASE WHEN is_new THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END
           AS action,
       changed_columns
FROM compared
