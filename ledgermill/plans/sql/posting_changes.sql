-- The postings whose number of copies a reload changes.
-- uses: loaded_postings
SELECT * EXCLUDE (is_new),
       count(*) FILTER (NOT is_new) AS stored_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM ft_posting_f UNION ALL SELECT *, true FROM loaded_postings)
GROUP BY ALL HAVING stored_copies <> new_copies
