-- The accounts that the balance mart takes, with the sign that a debit has for them.
-- uses: unusable_accounts
SELECT *, if(char_type = chr(1040), 1, -1) AS sign
FROM md_account_d ANTI JOIN unusable_accounts USING (account_rk)
