-- Monthly totals per debited and credited ledger account.
-- uses: two_sided_postings
SELECT date_trunc('month', oper_date)::DATE AS month_start,
       coalesce(debet_code, 'unknown') AS debet_ledger,
       coalesce(credit_code, 'unknown') AS credit_ledger,
       count(*) AS postings, coalesce(sum(debet_rub), 0)::DECIMAL(28, 8) AS amount_rub
FROM two_sided_postings GROUP BY ALL
