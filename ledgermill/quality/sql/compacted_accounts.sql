-- The account history cut at every start and end, and joined up again where nothing changes.
WITH cuts AS (
    SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS day
    FROM md_account_d
), states AS (
    SELECT c.account_rk, day,
           arg_max(struct_pack(account_number, char_type, currency_rk, currency_code),
                   data_actual_date) AS state
    FROM cuts AS c
    LEFT JOIN md_account_d AS a
      ON a.account_rk = c.account_rk AND day BETWEEN data_actual_date AND data_actual_end_date
    GROUP BY ALL
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_rk ORDER BY day)
)
SELECT account_rk, day AS data_actual_date,
       lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS data_actual_end_date, state.*
FROM changes
QUALIFY state IS NOT NULL
