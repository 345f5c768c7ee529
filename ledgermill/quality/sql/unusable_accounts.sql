-- The accounts that the balance mart leaves out.
-- uses: overlapping_versions
SELECT DISTINCT account_rk, CASE
    WHEN count(*) OVER (PARTITION BY account_rk) > 1 THEN 'several_versions'
    WHEN currency_rk IN (SELECT key_rk FROM overlapping_versions WHERE table_name = 'md_currency_d')
        THEN 'overlapping_currency_versions'
    WHEN currency_rk IN (
        SELECT key_rk FROM overlapping_versions WHERE table_name = 'md_exchange_rate_d'
    ) THEN 'overlapping_rates'
END AS reason
FROM md_account_d
QUALIFY reason IS NOT NULL
