-- Each account's last supplied balance before a day.
SELECT account_rk, on_date, currency_rk, balance_out, (DATE '2018-01-22' - on_date)::INT AS age_days
FROM ft_balance_f WHERE age_days > 0
QUALIFY on_date = max(on_date) OVER (PARTITION BY account_rk)
