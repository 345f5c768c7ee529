-- Both legs of every posting, with 0 on the other side.
-- uses: exact_postings
SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, credit_amount AS amount,
       credit, 0 AS debet
FROM exact_postings
UNION ALL
SELECT oper_date, 'debet', debet_account_rk, debet_amount, 0, debet
FROM exact_postings
