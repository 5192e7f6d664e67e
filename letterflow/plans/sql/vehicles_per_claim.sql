-- Histogram of vehicle rows per claim.
SELECT CAST(coalesce(n, 0) AS BIGINT) AS Vehicles, count(*) AS Claims
FROM claims c
LEFT JOIN (SELECT ClaimID, count(*) AS n FROM vehicles GROUP BY ClaimID) v
       ON c.ClaimID = v.ClaimID
GROUP BY 1
