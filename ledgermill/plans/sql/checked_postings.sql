-- The different staged postings with their dates read, and whether each is faulty.
-- uses: readable_dates
SELECT s.* REPLACE (d.day AS oper_date),
       d.day IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL AS faulty
FROM (SELECT DISTINCT * FROM stg_posting) AS s
LEFT JOIN readable_dates AS d ON d.written = trim(s.oper_date)
