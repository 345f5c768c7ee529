-- Consecutive supplied balances that the postings between them do not explain.
-- uses: legs, newest_accounts
WITH pairs AS (
    SELECT account_rk, lag(on_date) OVER by_date AS from_date, on_date AS to_date,
           balance_out::VARCHAR::DECIMAL(28, 8) AS closing, lag(closing) OVER by_date AS opening
    FROM ft_balance_f WHERE balance_out IS NOT NULL
    WINDOW by_date AS (PARTITION BY account_rk ORDER BY on_date)
), moved AS (
    SELECT *, opening + if(char_type = chr(1040), 1, -1) * (
        SELECT coalesce(sum(debet - credit), 0)::DECIMAL(28, 8) FROM legs AS l
        WHERE l.account_rk = p.account_rk AND oper_date > from_date AND oper_date <= to_date) AS due
    FROM pairs AS p JOIN newest_accounts USING (account_rk)
)
SELECT account_rk, from_date, to_date, round(closing, 2)::DECIMAL(23, 2) AS supplied,
       round(due, 2)::DECIMAL(23, 2) AS expected,
       round(closing - due, 2)::DECIMAL(23, 2) AS difference
FROM moved WHERE difference <> 0
