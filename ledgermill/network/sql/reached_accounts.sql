-- The first day on which money from an overdrawn account can be in each account.
WITH RECURSIVE arrivals AS (
    SELECT account_rk, on_date AS day FROM ft_balance_f
    WHERE on_date = DATE '2017-12-31' AND balance_out < 0
    UNION
    SELECT credit_account_rk, oper_date
    FROM arrivals JOIN ft_posting_f ON debet_account_rk = account_rk AND oper_date >= day
    WHERE debet_amount > 0 AND oper_date > DATE '2017-12-31'
)
SELECT account_rk, min(day) AS reached_on, min(day) = DATE '2017-12-31' AS is_source
FROM arrivals GROUP BY ALL
