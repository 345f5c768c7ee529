-- One row per currency and January day.
-- uses: report_days, day_rates
SELECT day AS on_date, currency_rk,
       (SELECT count(*) FROM md_currency_d AS v
        WHERE v.currency_rk = c.currency_rk AND day BETWEEN data_actual_date AND data_actual_end_date
       ) AS currency_versions,
       (SELECT count(*) FROM md_exchange_rate_d AS v
        WHERE v.currency_rk = c.currency_rk AND day BETWEEN data_actual_date AND data_actual_end_date
       ) AS rate_rows,
       coalesce(reduced_cource, 1) AS rate, reduced_cource IS NULL AS defaulted
FROM (SELECT DISTINCT currency_rk, unnest((SELECT list(day) FROM report_days)) AS day
      FROM md_currency_d) AS c
LEFT JOIN day_rates USING (day, currency_rk)
