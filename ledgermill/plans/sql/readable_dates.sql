-- Both spellings of every day that a ledger is likely to mention.
SELECT day::DATE AS day, unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%d.%m.%Y')]) AS written
FROM range(DATE '1990-01-01', DATE '2101-01-01', INTERVAL 1 DAY) AS days(day)
