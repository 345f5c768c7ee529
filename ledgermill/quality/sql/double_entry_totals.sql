-- Daily rouble debits and credits of the turnover mart.
-- uses: january_turnover, report_days
WITH days AS (
    SELECT day AS on_date, (SELECT count(*) FROM ft_posting_f WHERE oper_date = day) AS postings,
           count(account_rk) AS accounts,
           coalesce(sum(debet_amount_rub), 0)::DECIMAL(28, 8) AS debet_rub,
           coalesce(sum(credit_amount_rub), 0)::DECIMAL(28, 8) AS credit_rub
    FROM report_days LEFT JOIN january_turnover ON on_date = day
    GROUP BY day
)
SELECT *, (debet_rub - credit_rub)::DECIMAL(28, 8) AS imbalance_rub,
       (sum(imbalance_rub) OVER (ORDER BY on_date))::DECIMAL(28, 8) AS imbalance_to_date
FROM days
