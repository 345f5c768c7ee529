-- Each known account's year-end balance with all later postings applied.
-- uses: legs, newest_accounts
SELECT account_rk,
       (b.balance_out::VARCHAR::DECIMAL(28, 8)
        + if(char_type = chr(1040), 1, -1) * coalesce(net, 0))::DOUBLE AS balance_out,
       coalesce(counted, 0) AS legs, last_posting_date
FROM ft_balance_f AS b
JOIN newest_accounts USING (account_rk)
LEFT JOIN (SELECT account_rk, sum(debet - credit)::DECIMAL(28, 8) AS net, count(*) AS counted,
                  max(oper_date) AS last_posting_date
           FROM legs WHERE oper_date > DATE '2017-12-31' GROUP BY ALL) USING (account_rk)
WHERE on_date = DATE '2017-12-31'
