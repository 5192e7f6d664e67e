-- VINs on two or more distinct claims, with the loss-date span.
WITH p AS (
    SELECT DISTINCT v.VIN, v.ClaimID
    FROM vehicles v JOIN claims c ON v.ClaimID = c.ClaimID
    WHERE v.VIN IS NOT NULL AND v.VIN <> 'UNKNOWN'
)
SELECT p.VIN, count(*) AS Claims, min(c.LossDate) AS FirstLoss, max(c.LossDate) AS LastLoss
FROM p JOIN claims c ON p.ClaimID = c.ClaimID
GROUP BY p.VIN
HAVING count(*) >= 2
