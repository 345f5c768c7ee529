-- Each account's latest-starting covering version on each day on which it has a leg.
-- uses: legs
SELECT l.oper_date, a.*
FROM (SELECT DISTINCT oper_date, account_rk FROM legs) AS l
JOIN md_account_d AS a
  ON a.account_rk = l.account_rk
 AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY l.oper_date, a.account_rk ORDER BY data_actual_date DESC) = 1
