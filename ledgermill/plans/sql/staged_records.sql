-- The first line of each different record of each feed file.
-- uses: feed_cells
WITH records AS (
    SELECT feed, file_id, line_no, encoding,
           list(cell ORDER BY column_name) AS cells,
           list(CASE WHEN regexp_matches(column_name, '_rk$|_amount$|^ledger1?_account$')
                       OR column_name IN ('balance_out', 'reduced_cource', 'section_number')
                     THEN coalesce(try_cast(cell AS DECIMAL(38, 16))::VARCHAR, cell)
                     ELSE cell END ORDER BY column_name) AS compared
    FROM feed_cells WHERE in_record GROUP BY ALL
)
SELECT feed, file_id, line_no, encoding, cells
FROM records
QUALIFY line_no = min(line_no) OVER (PARTITION BY feed, file_id, compared)
