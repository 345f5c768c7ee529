-- The postings with a mirror image up to seven days later.
WITH counted AS (
    SELECT *, count(*) AS copies FROM ft_posting_f
    WHERE credit_amount > 0 AND debet_amount > 0 AND credit_account_rk <> debet_account_rk
    GROUP BY ALL
)
SELECT p.*, min(m.oper_date) AS reversal_date
FROM counted AS p
JOIN counted AS m
  ON m.debet_account_rk = p.credit_account_rk AND m.debet_amount = p.credit_amount
 AND m.credit_account_rk = p.debet_account_rk AND m.credit_amount = p.debet_amount
 AND m.oper_date - p.oper_date BETWEEN 0 AND 7
GROUP BY ALL
