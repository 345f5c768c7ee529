-- The postings, with the decimals that their amounts print as.
SELECT *,
       credit_amount::VARCHAR::DECIMAL(23, 8) AS credit,
       debet_amount::VARCHAR::DECIMAL(23, 8) AS debet
FROM ft_posting_f
