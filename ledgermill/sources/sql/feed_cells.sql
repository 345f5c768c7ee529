-- Every cell of every feed file under its column name, headers included.
WITH lines AS (
    SELECT feed, file_id, line_no, raw_line,
           CASE WHEN bool_and(try(decode(raw_line)) IS NOT NULL) OVER file
                THEN 'utf-8' ELSE 'cp1252' END AS encoding,
           min(line_no) FILTER (hex(raw_line) <> 'EFBBBF') OVER file AS header_line
    FROM feed_lines
    WHERE octet_length(raw_line) > 0
      AND feed IN ('ft_posting_f', 'ft_balance_f', 'md_account_d', 'md_currency_d',
                   'md_exchange_rate_d', 'md_ledger_account_s')
    WINDOW file AS (PARTITION BY feed, file_id)
), unmarked AS (
    SELECT *, CASE WHEN line_no = header_line THEN regexp_replace(hex(raw_line), '^EFBBBF', '')
                   ELSE hex(raw_line) END AS digits
    FROM lines WHERE line_no >= header_line
), decoded AS (
    -- The text lists the cp1252 characters of bytes 128 to 159, with ? for an undefined byte.
    SELECT *, CASE WHEN encoding = 'utf-8' THEN try(decode(unhex(digits))) ELSE array_to_string([
        coalesce(CASE WHEN byte BETWEEN 128 AND 159
                      THEN nullif('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[byte - 127], '?') END, chr(byte))
        FOR byte IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(digits, '..')]
    ], '') END AS line
    FROM unmarked
), split AS (
    SELECT *, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)
    ] AS cells
    FROM decoded
), headers AS (
    SELECT feed, file_id, lower(unnest(cells)) AS column_name, generate_subscripts(cells, 1) AS place
    FROM split WHERE line_no = header_line
)
SELECT feed, file_id, line_no, encoding, column_name, line_no > header_line AS in_record,
       CASE WHEN cells[place] NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
            THEN cells[place] END AS cell
FROM split JOIN headers USING (feed, file_id)
