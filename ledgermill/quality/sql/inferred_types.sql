-- The narrowest type of each feed file's columns.
-- uses: feed_cells
WITH cells AS (
    SELECT *, regexp_full_match(trim(cell), '[+-]?\d+') AS is_integer,
           regexp_full_match(trim(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM feed_cells
), counts AS (
    SELECT feed, file_id, column_name,
           count(*) FILTER (in_record) AS records,
           count(*) FILTER (in_record AND cell IS NULL) AS null_cells,
           count(*) FILTER (in_record AND is_integer) AS integers,
           count(*) FILTER (
               in_record AND (NOT is_number OR is_integer AND try_cast(cell AS BIGINT) IS NULL)
           ) AS texts
    FROM cells GROUP BY ALL
)
SELECT feed, file_id, column_name,
       CASE WHEN records = 0 OR texts > 0 THEN 'string'
            WHEN integers = records THEN 'bigint' ELSE 'double' END AS inferred_type,
       records, null_cells
FROM counts
