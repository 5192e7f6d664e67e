-- Claim extract of the fleet policy.
SELECT ClaimNumber AS Number, PolicyNumber, LossDate, InsuredName
FROM claims
WHERE PolicyNumber = 'FLT-0000000001'
