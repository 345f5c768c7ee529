-- Each January day's twenty accounts with the largest rouble turnover.
-- uses: january_turnover
SELECT on_date,
       (row_number() OVER (PARTITION BY on_date ORDER BY turnover_rub DESC, account_rk))::INT AS place,
       account_rk, turnover_rub,
       turnover_rub / nullif(sum(turnover_rub) OVER (PARTITION BY on_date), 0) AS share
FROM (SELECT *, (coalesce(debet_amount_rub, 0) + coalesce(credit_amount_rub, 0))::DECIMAL(28, 8)
                    AS turnover_rub
      FROM january_turnover)
QUALIFY place <= 20
