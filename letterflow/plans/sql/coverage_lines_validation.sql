-- Each coverage line with the first rule it fails.
SELECT PolicyNumber, VIN, CoverageType, State,
       CASE WHEN PolicyNumber IS NULL OR VIN IS NULL THEN 'missing_key'
            WHEN CoverageType IS NULL
                 OR CoverageType NOT IN ('BI', 'PD', 'COMP', 'COLL', 'UM', 'MED') THEN 'unknown_type'
            WHEN State IS NULL THEN 'missing_state'
            WHEN NOT regexp_matches(State, '^[A-Z]{2}$') THEN 'bad_state'
            WHEN Limit1 < 0 OR Limit2 < 0 OR Limit3 < 0 OR Deductible < 0 THEN 'negative_amount'
       END AS Reason
FROM coverage_lines
