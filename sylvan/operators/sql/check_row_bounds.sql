-- The name count against the production bounds and bounds around the count.
WITH n AS (SELECT count(*) AS rows FROM name_records)
SELECT b.lo, b.hi, n.rows, n.rows BETWEEN b.lo AND b.hi AS ok
FROM n, LATERAL (VALUES (1600000, 2000000), (0, n.rows), (n.rows + 1, n.rows + 1)) b(lo, hi)
