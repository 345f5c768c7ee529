-- The runs of at least three equal payments, each seven days after the last.
WITH RECURSIVE dates AS (
    SELECT DISTINCT debet_account_rk, credit_account_rk, debet_amount, oper_date AS last_date
    FROM ft_posting_f WHERE debet_amount > 0
), chains AS (
    SELECT *, last_date AS first_date FROM dates
    ANTI JOIN (SELECT * REPLACE (last_date + 7 AS last_date) FROM dates)
        USING (debet_account_rk, credit_account_rk, debet_amount, last_date)
    UNION ALL
    FROM (SELECT * REPLACE (last_date + 7 AS last_date) FROM chains)
    SEMI JOIN dates USING (debet_account_rk, credit_account_rk, debet_amount, last_date)
)
SELECT debet_account_rk, credit_account_rk, debet_amount, first_date, max(last_date) AS last_date,
       count(*) AS payments, max(last_date) + 7 AS next_date
FROM chains GROUP BY ALL HAVING payments >= 3
