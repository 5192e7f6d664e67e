-- Claims with no vehicle row.
SELECT ClaimID, ClaimNumber, PolicyNumber, LossDate
FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.ClaimID = c.ClaimID)
