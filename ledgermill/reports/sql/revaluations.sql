-- January's change in rouble value that turnover does not explain.
-- uses: account_figures
WITH figures AS (
    SELECT *, if(char_type = chr(1040), 1, -1)
                  * (coalesce(debits, 0) - coalesce(credits, 0))::DECIMAL(28, 8) AS net,
           closing::VARCHAR::DECIMAL(28, 8) - opening::VARCHAR::DECIMAL(28, 8) - net AS effect
    FROM account_figures
)
SELECT account_rk, currency_rk, opening AS opening_rub, net::DOUBLE AS net_turnover_rub,
       closing AS closing_rub, effect::DOUBLE AS revaluation_rub
FROM figures WHERE abs(effect) > 0.005
