-- The balance mart rolled through January one day at a time, on stored and on rerun turnover.
-- uses: seeded_balances, usable_accounts, january_turnover, rerun_turnover
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT 'stored' AS scenario, * FROM january_turnover
    UNION ALL SELECT 'rerun', * EXCLUDE (stale) FROM rerun_turnover
), seeds AS (
    SELECT *, balance_out::VARCHAR::DECIMAL(28, 8) AS balance FROM seeded_balances
), walk AS (
    -- One row per account and day: its latest mart row by the end of that day.
    SELECT unnest(['stored', 'rerun']) AS scenario, account_rk, currency_rk, sign,
           DATE '2017-12-31' AS day, s.latest, s.balance, NULL::DATE AS rolled_from
    FROM usable_accounts
    LEFT JOIN (SELECT account_rk, max(on_date) AS latest, arg_max_null(balance, on_date) AS balance
               FROM seeds WHERE on_date < DATE '2018-01-01' GROUP BY ALL) AS s USING (account_rk)
    UNION ALL
    SELECT w.scenario, w.account_rk, w.currency_rk, w.sign, w.day + 1,
           if(c.currency_rk IS NULL, coalesce(s.on_date, w.latest), w.day + 1),
           CASE WHEN c.currency_rk IS NOT NULL
                THEN w.balance + w.sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0))
                WHEN s.on_date IS NOT NULL THEN s.balance ELSE w.balance END,
           if(c.currency_rk IS NULL, NULL, w.latest)
    FROM walk AS w
    LEFT JOIN md_currency_d AS c
      ON c.currency_rk = w.currency_rk
     AND w.latest BETWEEN c.data_actual_date AND c.data_actual_end_date
    LEFT JOIN seeds AS s ON s.account_rk = w.account_rk AND s.on_date = w.day + 1
    LEFT JOIN moves AS m
      ON m.scenario = w.scenario AND m.account_rk = w.account_rk AND m.on_date = w.day + 1
    WHERE w.day < DATE '2018-01-31'
), rolled AS (
    SELECT scenario, day AS on_date, account_rk, balance::VARCHAR::DOUBLE AS balance_out,
           balance_out * coalesce(reduced_cource, 1) AS balance_out_rub
    FROM walk AS w
    LEFT JOIN md_exchange_rate_d AS r
      ON r.currency_rk = w.currency_rk
     AND rolled_from BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE rolled_from IS NOT NULL
)
FROM rolled
UNION ALL
SELECT unnest(['stored', 'rerun']), * FROM seeded_balances ANTI JOIN rolled USING (on_date, account_rk)
