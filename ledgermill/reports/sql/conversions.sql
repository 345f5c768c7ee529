-- Totals per ordered pair of different currencies.
-- uses: two_sided_postings
SELECT debet_currency_rk, credit_currency_rk, count(*) AS postings,
       sum(debet)::DECIMAL(28, 8) AS debet_amount, sum(credit)::DECIMAL(28, 8) AS credit_amount,
       (sum(debet_rub) - sum(credit_rub))::DECIMAL(28, 8) AS difference_rub
FROM two_sided_postings
WHERE debet IS NOT NULL AND credit IS NOT NULL AND debet_currency_rk <> credit_currency_rk
GROUP BY ALL
