-- January's balance mart with one day rolled again on rerun turnover.
-- uses: january_balances, usable_accounts, rerun_turnover
WITH previous AS (
    FROM january_balances WHERE on_date < DATE '2018-01-15'
    QUALIFY on_date = max(on_date) OVER (PARTITION BY account_rk)
), rolled AS (
    SELECT DATE '2018-01-15' AS on_date, account_rk,
           (p.balance_out::VARCHAR::DECIMAL(28, 8)
            + sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)))::DOUBLE AS balance,
           balance * coalesce(reduced_cource, 1)
    FROM previous AS p
    JOIN usable_accounts AS a USING (account_rk)
    JOIN md_currency_d AS c USING (currency_rk)
    LEFT JOIN (FROM rerun_turnover WHERE on_date = DATE '2018-01-15') USING (account_rk)
    LEFT JOIN md_exchange_rate_d AS r
      ON r.currency_rk = a.currency_rk
     AND p.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE p.on_date BETWEEN c.data_actual_date AND c.data_actual_end_date
)
FROM january_balances ANTI JOIN rolled USING (on_date, account_rk)
UNION ALL
FROM rolled
