-- The last sound posting delivery, or the stored postings if there is none.
-- uses: checked_postings
WITH sound AS (SELECT delivery_date FROM checked_postings GROUP BY ALL HAVING NOT bool_or(faulty))
SELECT * EXCLUDE (delivery_date, faulty) FROM checked_postings
WHERE delivery_date = (SELECT max(delivery_date) FROM sound)
UNION ALL
SELECT * FROM ft_posting_f WHERE NOT EXISTS (FROM sound)
