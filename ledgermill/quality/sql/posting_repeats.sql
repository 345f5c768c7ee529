-- The postings that are stored more than once.
SELECT *, count(*) AS copies FROM ft_posting_f GROUP BY ALL HAVING copies > 1
