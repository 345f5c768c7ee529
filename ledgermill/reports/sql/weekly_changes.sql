-- Weekly debits and credits per account, against the week before.
-- uses: legs
WITH weeks AS (
    SELECT account_rk, date_trunc('week', oper_date)::DATE AS week_start, count(*) AS legs,
           coalesce(sum(debet), 0)::DECIMAL(28, 8) AS debet_amount,
           coalesce(sum(credit), 0)::DECIMAL(28, 8) AS credit_amount
    FROM legs GROUP BY ALL
)
SELECT w.*, coalesce(p.debet_amount + p.credit_amount, 0)::DECIMAL(28, 8) AS previous_turnover,
       (w.debet_amount + w.credit_amount - previous_turnover)::DECIMAL(28, 8) AS turnover_change
FROM weeks AS w
LEFT JOIN weeks AS p ON p.account_rk = w.account_rk AND p.week_start = w.week_start - 7
