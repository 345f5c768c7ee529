-- The balances rolled to one day straight from the seeded mart.
-- uses: seeded_balances, usable_accounts, day_turnover
WITH previous AS (
    FROM seeded_balances WHERE on_date < DATE '2018-01-15'
    QUALIFY on_date = max(on_date) OVER (PARTITION BY account_rk)
), rolled AS (
    SELECT account_rk, reduced_cource,
           (p.balance_out::VARCHAR::DECIMAL(28, 8)
            + sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)))::DOUBLE AS balance
    FROM previous AS p
    JOIN usable_accounts AS a USING (account_rk)
    LEFT JOIN day_turnover USING (account_rk)
    LEFT JOIN md_exchange_rate_d AS r
      ON r.currency_rk = a.currency_rk
     AND p.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
)
SELECT DATE '2018-01-15' AS on_date, account_rk, balance AS balance_out,
       balance * coalesce(reduced_cource, 1) AS balance_out_rub
FROM rolled
