-- Rows and columns of the claim extract (limit 100) and the denial extract.
SELECT 'claim' AS Extract, least(100, (SELECT count(*) FROM claims)) AS Rows, 4 AS Columns
UNION ALL
SELECT 'denial', (SELECT count(*) FROM claims c LEFT JOIN vehicles v ON c.ClaimID = v.ClaimID), 6
