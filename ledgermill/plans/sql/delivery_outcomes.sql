-- What each delivery does to each table when one fault rejects it for all tables.
-- uses: checked_postings, checked_balances, checked_accounts, checked_rates, checked_chart
WITH staged AS (
    SELECT 'ft_balance_f' AS table_name, delivery_date, faulty, account_rk AS id, on_date AS day
    FROM checked_balances
    UNION ALL
    SELECT 'md_account_d', delivery_date, faulty, account_rk, data_actual_date FROM checked_accounts
    UNION ALL
    SELECT 'md_exchange_rate_d', delivery_date, faulty, currency_rk, data_actual_date
    FROM checked_rates
    UNION ALL
    SELECT 'md_ledger_account_s', delivery_date, faulty, ledger_account, start_date FROM checked_chart
    UNION ALL
    SELECT 'ft_posting_f', delivery_date, faulty, NULL, NULL FROM checked_postings
), judged AS (
    SELECT *, NOT bool_or(faulty) OVER (PARTITION BY delivery_date) AS accepted FROM staged
), known AS (
    SELECT table_name, id, day, delivery_date AS since FROM judged WHERE accepted
    UNION ALL SELECT 'ft_balance_f', account_rk, on_date, NULL FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', account_rk, data_actual_date, NULL FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, NULL FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, NULL FROM md_ledger_account_s
), matched AS (
    SELECT *, EXISTS (
        FROM known AS k
        WHERE k.table_name = j.table_name AND k.id = j.id AND k.day = j.day
          AND (k.since IS NULL OR k.since < j.delivery_date)) AS was_known
    FROM judged AS j
)
SELECT delivery_date, table_name, CASE WHEN accepted THEN 'SUCCES' ELSE 'FAILURE' END AS status,
       count(*) AS staged_rows,
       count(*) FILTER (accepted AND NOT was_known) AS inserted,
       count(*) FILTER (accepted AND was_known) AS updated
FROM matched GROUP BY ALL
