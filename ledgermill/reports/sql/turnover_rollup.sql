-- January's rouble turnover at every level of the chart.
-- uses: january_turnover, posting_day_accounts
WITH placed AS (
    SELECT t.*, account_number[:5] AS code, section_number, ledger1_account
    FROM january_turnover AS t
    JOIN posting_day_accounts AS a ON a.account_rk = t.account_rk AND a.oper_date = t.on_date
    ASOF LEFT JOIN md_ledger_account_s
      ON ledger_account::VARCHAR = account_number[:5] AND t.on_date >= start_date
)
SELECT (3 - bit_count(grouping(section_number, ledger1_account, code)))::INT AS level,
       section_number, ledger1_account, code AS ledger_account,
       count(DISTINCT account_rk) AS accounts,
       coalesce(sum(debet_amount_rub), 0)::DECIMAL(28, 8) AS debet_rub,
       coalesce(sum(credit_amount_rub), 0)::DECIMAL(28, 8) AS credit_rub
FROM placed GROUP BY ROLLUP (section_number, ledger1_account, code) HAVING count(*) > 0
