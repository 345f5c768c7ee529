-- Every uncovered day after a version's end, up to the key's next start.
-- uses: covering_versions
SELECT table_name, key_rk, a.last_day + 1 AS gap_start, min(b.first_day) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days
FROM covering_versions AS a JOIN covering_versions AS b USING (table_name, key_rk)
WHERE b.last_day > a.last_day
GROUP BY table_name, key_rk, gap_start HAVING gap_end >= gap_start
