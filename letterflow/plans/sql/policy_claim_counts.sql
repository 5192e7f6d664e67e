-- Claims, vehicle rows and loss-date span per policy.
WITH n AS (SELECT ClaimID, count(*) AS n FROM vehicles GROUP BY ClaimID)
SELECT c.PolicyNumber, count(*) AS Claims, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS Vehicles,
       min(c.LossDate) AS FirstLoss, max(c.LossDate) AS LastLoss
FROM claims c
LEFT JOIN n ON c.ClaimID = n.ClaimID
WHERE c.PolicyNumber IS NOT NULL
GROUP BY c.PolicyNumber
