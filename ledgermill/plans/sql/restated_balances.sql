-- The balances that change when January is rolled again on rerun turnover.
-- uses: balance_scenarios
SELECT on_date, account_rk, o.balance_out AS old_balance, n.balance_out AS new_balance,
       n.balance_out_rub AS new_balance_rub,
       (new_balance::VARCHAR::DECIMAL(28, 8) - old_balance::VARCHAR::DECIMAL(28, 8))::DOUBLE
           AS difference
FROM balance_scenarios AS o JOIN balance_scenarios AS n USING (on_date, account_rk)
WHERE o.scenario = 'stored' AND n.scenario = 'rerun' AND old_balance <> new_balance
