WITH t AS (SELECT sede AS raw_sede, count(*) AS rows FROM screenings GROUP BY sede)
SELECT raw_sede, rows, upper(trim(raw_sede)) AS cleaned, coalesce(upper(trim(raw_sede)) IN (SELECT sede FROM care_sites), FALSE) AS matches_after_cleanup
FROM t WHERE raw_sede IS NULL OR raw_sede NOT IN (SELECT sede FROM care_sites)
