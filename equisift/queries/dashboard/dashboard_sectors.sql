-- The choices of the sector filter.
-- Uses: visible_records
SELECT 1::BIGINT AS row_rank, 'All' AS sector, count(*) AS n_stocks FROM visible_records
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY sector), sector, count(*)
FROM visible_records
WHERE sector <> 'All'
GROUP BY sector
