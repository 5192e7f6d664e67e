-- Each vehicle row with the first rule it fails.
SELECT v.ClaimID, v.VIN, v.Year,
       CASE WHEN c.ClaimID IS NULL THEN 'unknown_claim'
            WHEN v.VIN IS NULL OR regexp_matches(v.VIN, '^\s*$') OR lower(v.VIN) = 'unknown'
                 THEN 'missing_vin'
            WHEN NOT regexp_matches(v.VIN, '^[A-HJ-NPR-Z0-9]{17}$') THEN 'bad_vin'
            WHEN v.Year IS NULL OR v.Year < 1900 OR v.Year > 2100 THEN 'bad_year'
       END AS Reason
FROM vehicles v
LEFT JOIN (SELECT DISTINCT ClaimID FROM claims) c ON v.ClaimID = c.ClaimID
