-- The different staged account versions, read and cut, and whether each is faulty.
-- uses: readable_dates
SELECT s.* REPLACE (d.day AS data_actual_date, e.day AS data_actual_end_date,
                    account_number[:20] AS account_number, char_type[:1] AS char_type,
                    currency_code[:3] AS currency_code),
       d.day IS NULL OR e.day IS NULL OR account_rk IS NULL OR account_number IS NULL
           OR char_type IS NULL OR currency_rk IS NULL OR currency_code IS NULL AS incomplete,
       incomplete OR count(*) OVER (PARTITION BY delivery_date, d.day, account_rk) > 1 AS faulty
FROM (SELECT DISTINCT * FROM stg_account) AS s
LEFT JOIN readable_dates AS d ON d.written = trim(s.data_actual_date)
LEFT JOIN readable_dates AS e ON e.written = trim(s.data_actual_end_date)
