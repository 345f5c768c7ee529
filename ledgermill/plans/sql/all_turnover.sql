-- The turnover of every day.
-- uses: rouble_legs
SELECT oper_date AS on_date, account_rk,
       sum(if(side = 'credit', exact_amount, 0))::DECIMAL(23, 8) AS credit_amount,
       sum(if(side = 'credit', amount_rub, 0))::DECIMAL(23, 8) AS credit_amount_rub,
       sum(if(side = 'debet', exact_amount, 0))::DECIMAL(23, 8) AS debet_amount,
       sum(if(side = 'debet', amount_rub, 0))::DECIMAL(23, 8) AS debet_amount_rub
FROM (SELECT *, amount::VARCHAR::DECIMAL(23, 8) AS exact_amount FROM rouble_legs)
GROUP BY ALL
