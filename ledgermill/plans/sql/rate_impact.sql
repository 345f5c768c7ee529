-- January's account-days whose rouble turnover differs under reloaded rates.
-- uses: turnover_scenarios, report_days
SELECT on_date, account_rk,
       o.credit_amount_rub AS old_credit_rub, n.credit_amount_rub AS new_credit_rub,
       o.debet_amount_rub AS old_debet_rub, n.debet_amount_rub AS new_debet_rub
FROM turnover_scenarios AS o JOIN turnover_scenarios AS n USING (on_date, account_rk)
WHERE o.scenario = 'stored' AND n.scenario = 'new rates' AND on_date IN (FROM report_days)
  AND (old_credit_rub IS DISTINCT FROM new_credit_rub OR old_debet_rub IS DISTINCT FROM new_debet_rub)
