-- The loaded columns of the different staged chart entries, and whether each is faulty.
-- uses: readable_dates
SELECT chapter_name[:16] AS chapter_name,
       round_even(section_number, 0)::INT AS section_number,
       section_name[:22] AS section_name,
       subsection_name[:21] AS subsection_name,
       round_even(ledger1_account, 0)::INT AS ledger1_account,
       ledger1_account_name[:47] AS ledger1_account_name,
       ledger_account,
       ledger_account_name[:153] AS ledger_account_name,
       rpad(characteristic, 1, ' ') AS characteristic,
       d.day AS start_date,
       e.day AS end_date,
       delivery_date,
       d.day IS NULL OR ledger_account IS NULL OR (e.day IS NULL AND s.end_date IS NOT NULL)
           OR coalesce(length(rtrim(s.ledger_account_name)) > 153, false)
           OR count(*) OVER (PARTITION BY delivery_date, d.day, ledger_account) > 1 AS faulty
FROM (SELECT DISTINCT * FROM stg_ledger_account) AS s
LEFT JOIN readable_dates AS d ON d.written = trim(s.start_date)
LEFT JOIN readable_dates AS e ON e.written = trim(s.end_date)
