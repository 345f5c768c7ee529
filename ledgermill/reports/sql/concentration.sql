-- How each account's debits are shared among its counterparties.
-- uses: exact_postings
WITH flows AS (
    SELECT debet_account_rk AS account_rk, credit_account_rk, sum(debet) AS flow,
           sum(debet) / sum(sum(debet)) OVER (PARTITION BY debet_account_rk) AS share
    FROM exact_postings WHERE debet_amount > 0 AND debet_account_rk <> credit_account_rk
    GROUP BY debet_account_rk, credit_account_rk
)
SELECT account_rk, count(*) AS counterparties, sum(flow)::DECIMAL(28, 8) AS debet_amount,
       first(credit_account_rk ORDER BY flow DESC, credit_account_rk) AS top_counterparty_rk,
       max(share) AS top_share, sum(share * share) AS concentration
FROM flows GROUP BY ALL
