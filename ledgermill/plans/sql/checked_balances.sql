-- The different staged balances with their dates read, and whether each is faulty.
-- uses: readable_dates
SELECT s.* REPLACE (d.day AS on_date),
       d.day IS NULL OR account_rk IS NULL
           OR count(*) OVER (PARTITION BY delivery_date, d.day, account_rk) > 1 AS faulty
FROM (SELECT DISTINCT * FROM stg_balance) AS s
LEFT JOIN readable_dates AS d ON d.written = trim(s.on_date)
