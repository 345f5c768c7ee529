-- Each day's opposite flows between two accounts.
-- uses: exact_postings
SELECT oper_date, least(debet_account_rk, credit_account_rk) AS low_account_rk,
       greatest(debet_account_rk, credit_account_rk) AS high_account_rk, count(*) AS postings,
       coalesce(sum(debet) FILTER (debet_account_rk < credit_account_rk), 0)::DECIMAL(28, 8)
           AS debited,
       coalesce(sum(credit) FILTER (credit_account_rk < debet_account_rk), 0)::DECIMAL(28, 8)
           AS credited,
       (debited - credited)::DECIMAL(28, 8) AS net
FROM exact_postings
GROUP BY oper_date, low_account_rk, high_account_rk HAVING count(DISTINCT debet_account_rk) = 2
