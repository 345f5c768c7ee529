-- What is wrong with each account version.
WITH chart AS (
    FROM md_ledger_account_s QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account)
), currencies AS (
    FROM md_currency_d
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY currency_rk)
), findings AS (
    SELECT account_rk, a.data_actual_date, unnest([
        if(char_type NOT IN (chr(1040), chr(1055)), 'odd_char_type', NULL),
        if(NOT regexp_full_match(account_number, '[0-9]{20}'), 'bad_number', NULL),
        if(ledger_account IS NULL, 'unknown_ledger', NULL),
        if(characteristic <> char_type, 'type_differs', NULL),
        if(c.data_actual_date IS NULL, 'unknown_currency', NULL),
        if(c.currency_code <> a.currency_code, 'code_differs', NULL)
    ]) AS problem
    FROM md_account_d AS a
    LEFT JOIN chart ON ledger_account::VARCHAR = account_number[:5]
    LEFT JOIN currencies AS c USING (currency_rk)
)
FROM findings WHERE problem IS NOT NULL
