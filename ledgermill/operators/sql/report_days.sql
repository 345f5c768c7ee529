-- The days that the queries report on by default.
SELECT DATE '2018-01-01' + n::INT AS day FROM range(31) AS days(n)
