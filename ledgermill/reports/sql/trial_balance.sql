-- Form 101 for January, unrounded.
-- uses: account_figures
WITH figures AS (
    SELECT account_number[:5] AS code, char_type, opening, closing,
           debits::DOUBLE AS debits, credits::DOUBLE AS credits,
           currency_rk IN (SELECT currency_rk FROM md_currency_d WHERE currency_code = '643') AS rub
    FROM account_figures
), chapters AS (
    SELECT ledger_account::VARCHAR AS code, arg_max_null(chapter, start_date) AS chapter
    FROM md_ledger_account_s WHERE start_date <= DATE '2018-01-31' GROUP BY ALL
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter,
       code AS ledger_account, char_type AS charasteristic,
       coalesce(fsum(opening) FILTER (rub), 0) AS balance_in_rub,
       coalesce(fsum(opening) FILTER (NOT rub), 0) AS balance_in_val,
       coalesce(fsum(opening), 0) AS balance_in_total,
       coalesce(fsum(debits) FILTER (rub), 0) AS turn_deb_rub,
       coalesce(fsum(debits) FILTER (NOT rub), 0) AS turn_deb_val,
       coalesce(fsum(debits), 0) AS turn_deb_total,
       coalesce(fsum(credits) FILTER (rub), 0) AS turn_cre_rub,
       coalesce(fsum(credits) FILTER (NOT rub), 0) AS turn_cre_val,
       coalesce(fsum(credits), 0) AS turn_cre_total,
       coalesce(fsum(closing) FILTER (rub), 0) AS balance_out_rub,
       coalesce(fsum(closing) FILTER (NOT rub), 0) AS balance_out_val,
       coalesce(fsum(closing), 0) AS balance_out_total
FROM figures LEFT JOIN chapters USING (code)
GROUP BY ALL
