-- Each claim with the first rule it fails.
SELECT ClaimID, ClaimNumber,
       CASE WHEN PolicyNumber IS NULL OR regexp_matches(PolicyNumber, '^\s*$') THEN 'missing_policy'
            WHEN LossDate IS NULL THEN 'missing_loss_date'
            WHEN LossDate < DATE '1950-01-01' OR LossDate > CAST(ReportedAt AS DATE) THEN 'bad_loss_date'
            WHEN InsuredName IS NULL OR regexp_matches(InsuredName, '^\s*$') THEN 'missing_insured'
       END AS Reason
FROM claims
