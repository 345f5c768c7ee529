-- The accounts that are open on a day.
SELECT account_rk, a.data_actual_date, account_number, char_type, a.currency_rk, code_iso_char,
       ledger_account, ledger_account_name
FROM md_account_d AS a
LEFT JOIN md_currency_d AS c
  ON c.currency_rk = a.currency_rk
 AND DATE '2018-01-15' BETWEEN c.data_actual_date AND c.data_actual_end_date
LEFT JOIN md_ledger_account_s
  ON ledger_account::VARCHAR = account_number[:5] AND start_date <= DATE '2018-01-15'
WHERE DATE '2018-01-15' BETWEEN a.data_actual_date AND a.data_actual_end_date
QUALIFY row_number() OVER (
    PARTITION BY account_rk
    ORDER BY a.data_actual_date DESC, c.data_actual_date DESC, start_date DESC) = 1
