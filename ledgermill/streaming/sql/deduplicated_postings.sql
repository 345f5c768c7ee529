-- The different sound staged postings.
-- uses: checked_postings
SELECT * EXCLUDE (faulty) FROM checked_postings WHERE NOT faulty
