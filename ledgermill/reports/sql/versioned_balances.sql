-- A balance for every account and January day on which it is open.
-- uses: report_days, legs, day_rates
WITH days AS (
    FROM md_account_d JOIN report_days ON day BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk, day)
), openings AS (
    SELECT account_rk, true AS supplied,
           arg_max_null(balance_out, on_date)::VARCHAR::DECIMAL(28, 8) AS opening
    FROM ft_balance_f WHERE on_date < DATE '2018-01-01' GROUP BY ALL
), moves AS (
    SELECT account_rk, oper_date AS day, sum(debet - credit)::DECIMAL(28, 8) AS net
    FROM legs GROUP BY ALL
)
SELECT day AS on_date, account_rk,
       (if(supplied, opening, 0) + sum(if(char_type = chr(1040), 1, -1) * coalesce(net, 0))
            OVER (PARTITION BY account_rk ORDER BY day))::DOUBLE AS balance_out,
       balance_out * coalesce(reduced_cource, 1) AS balance_out_rub
FROM days
LEFT JOIN openings USING (account_rk)
LEFT JOIN moves USING (account_rk, day)
LEFT JOIN day_rates USING (day, currency_rk)
