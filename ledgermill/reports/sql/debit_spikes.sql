-- The daily debits that exceed five times the account's mean of the 28 days before.
-- uses: exact_postings
WITH days AS (
    SELECT debet_account_rk AS account_rk, oper_date,
           coalesce(sum(debet), 0)::DECIMAL(28, 8) AS debet_amount
    FROM exact_postings GROUP BY ALL
)
SELECT d.*, count(*) AS history_days, avg(h.debet_amount) AS history_mean
FROM days AS d
JOIN days AS h ON h.account_rk = d.account_rk AND d.oper_date - h.oper_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING count(*) >= 5 AND sum(h.debet_amount) > 0 AND sum(d.debet_amount) > 5 * sum(h.debet_amount)
