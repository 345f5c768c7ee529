-- Every two versions of a key that share a day.
-- uses: covering_versions
SELECT table_name, key_rk, a.first_day AS first_start, b.first_day AS second_start,
       least(a.last_day, b.last_day) AS overlap_end,
       (overlap_end - second_start + 1)::INT AS overlap_days
FROM covering_versions AS a JOIN covering_versions AS b USING (table_name, key_rk)
WHERE a.first_day < b.first_day AND b.first_day <= a.last_day
