-- The different staged rates, read and cut, and whether each is faulty.
-- uses: readable_dates
SELECT s.* REPLACE (d.day AS data_actual_date, e.day AS data_actual_end_date,
                    code_iso_num[:3] AS code_iso_num),
       d.day IS NULL OR currency_rk IS NULL OR (e.day IS NULL AND s.data_actual_end_date IS NOT NULL)
           OR count(*) OVER (PARTITION BY delivery_date, d.day, currency_rk) > 1 AS faulty
FROM (SELECT DISTINCT * FROM stg_exchange_rate) AS s
LEFT JOIN readable_dates AS d ON d.written = trim(s.data_actual_date)
LEFT JOIN readable_dates AS e ON e.written = trim(s.data_actual_end_date)
