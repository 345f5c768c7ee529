-- The chart of accounts after its sound deliveries. Columns that are not loaded stay as stored.
-- uses: checked_chart
WITH winners AS (
    FROM (FROM md_ledger_account_s
          UNION ALL BY NAME
          FROM checked_chart QUALIFY NOT bool_or(faulty) OVER (PARTITION BY delivery_date))
    QUALIFY row_number() OVER (
        PARTITION BY ledger_account, start_date ORDER BY delivery_date DESC NULLS LAST) = 1
)
SELECT s.chapter, w.chapter_name, w.section_number, w.section_name, w.subsection_name,
       w.ledger1_account, w.ledger1_account_name, ledger_account, w.ledger_account_name,
       w.characteristic, s.is_resident, s.is_reserve, s.is_reserved, s.is_loan, s.id_reserved_assets,
       s.id_overdue, s.is_interest, s.pair_account, start_date, w.end_date, s.is_rub_only, s.mit_term,
       s.min_term_measure, s.max_term, s.max_term_measure, s.ledger_acc_ful_name_tarnsit,
       s.is_revaluation, s.is_correct
FROM winners AS w LEFT JOIN md_ledger_account_s AS s USING (ledger_account, start_date)
