-- Each day's cycles of payments through three accounts.
WITH pays AS (
    SELECT DISTINCT oper_date, debet_account_rk AS payer, credit_account_rk AS payee
    FROM ft_posting_f WHERE debet_amount > 0 AND payer <> payee
)
SELECT a.oper_date, a.payer AS first_rk, b.payer AS second_rk, c.payer AS third_rk
FROM pays AS a
JOIN pays AS b ON b.oper_date = a.oper_date AND b.payer = a.payee
JOIN pays AS c ON c.oper_date = a.oper_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
