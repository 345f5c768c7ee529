-- The legs that turnover does not count.
-- uses: legs
SELECT oper_date, side, account_rk, amount, CASE
    WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
    WHEN NOT EXISTS (
        FROM md_account_d AS a
        WHERE a.account_rk = l.account_rk
          AND oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    ) THEN 'account_not_in_force'
    ELSE 'currency_not_in_force'
END AS reason
FROM legs AS l
WHERE NOT EXISTS (
    FROM md_account_d AS a JOIN md_currency_d AS c USING (currency_rk)
    WHERE a.account_rk = l.account_rk
      AND oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
      AND oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date)
