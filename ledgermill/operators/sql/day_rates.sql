-- Each currency's latest-starting covering rate on each posting or report day.
-- uses: report_days
SELECT day, currency_rk, reduced_cource, reduced_cource::VARCHAR::DECIMAL(15, 10) AS exact_rate
FROM (SELECT oper_date AS day FROM ft_posting_f UNION SELECT day FROM report_days)
JOIN md_exchange_rate_d ON day BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY day, currency_rk ORDER BY data_actual_date DESC) = 1
