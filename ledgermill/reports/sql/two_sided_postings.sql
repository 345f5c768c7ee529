-- Each posting with the ledger account, currency and rouble value of both its sides.
-- uses: exact_postings, posting_day_accounts, day_rates
SELECT p.*, d.account_number[:5] AS debet_code, c.account_number[:5] AS credit_code,
       d.currency_rk AS debet_currency_rk, c.currency_rk AS credit_currency_rk,
       round(debet * coalesce(dr.exact_rate, 1)::DECIMAL(15, 10), 8) AS debet_rub,
       round(credit * coalesce(cr.exact_rate, 1)::DECIMAL(15, 10), 8) AS credit_rub
FROM exact_postings AS p
LEFT JOIN posting_day_accounts AS d ON d.account_rk = debet_account_rk AND d.oper_date = p.oper_date
LEFT JOIN posting_day_accounts AS c ON c.account_rk = credit_account_rk AND c.oper_date = p.oper_date
LEFT JOIN day_rates AS dr ON dr.currency_rk = d.currency_rk AND dr.day = p.oper_date
LEFT JOIN day_rates AS cr ON cr.currency_rk = c.currency_rk AND cr.day = p.oper_date
