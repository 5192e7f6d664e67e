-- Vehicle ClaimIDs on no claim, with their rows and distinct VINs.
SELECT ClaimID, count(*) AS Rows, count(DISTINCT VIN) AS Vins
FROM vehicles
WHERE ClaimID NOT IN (SELECT ClaimID FROM claims)
GROUP BY ClaimID
