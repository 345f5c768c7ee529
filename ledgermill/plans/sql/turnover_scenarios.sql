-- Daily turnover from the tables as stored, with reloaded postings, and with reloaded rates.
-- uses: loaded_postings, loaded_rates
WITH postings AS (
    SELECT unnest(['stored', 'new rates']) AS scenario, * FROM ft_posting_f
    UNION ALL SELECT 'new postings', * FROM loaded_postings
), rates AS (
    SELECT unnest(['stored', 'new postings']) AS scenario, * FROM md_exchange_rate_d
    UNION ALL SELECT 'new rates', * FROM loaded_rates
), sides AS (
    SELECT scenario, oper_date AS on_date, unnest([
        {account_rk: credit_account_rk, credit: credit_amount::VARCHAR::DECIMAL(23, 8), debet: 0},
        {account_rk: debet_account_rk, credit: 0, debet: debet_amount::VARCHAR::DECIMAL(23, 8)}
    ], recursive := true)
    FROM postings
), counted AS (
    SELECT s.*, coalesce(r.reduced_cource::VARCHAR::DECIMAL(15, 10), 1)::DECIMAL(15, 10) AS rate
    FROM sides AS s
    JOIN md_account_d AS a USING (account_rk)
    JOIN md_currency_d AS c USING (currency_rk)
    LEFT JOIN rates AS r
      ON r.scenario = s.scenario AND r.currency_rk = a.currency_rk
     AND on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
      AND on_date BETWEEN c.data_actual_date AND c.data_actual_end_date
)
SELECT scenario, on_date, account_rk,
       sum(credit)::DECIMAL(23, 8) AS credit_amount,
       sum(round(credit * rate, 8))::DECIMAL(23, 8) AS credit_amount_rub,
       sum(debet)::DECIMAL(23, 8) AS debet_amount,
       sum(round(debet * rate, 8))::DECIMAL(23, 8) AS debet_amount_rub
FROM counted GROUP BY ALL
