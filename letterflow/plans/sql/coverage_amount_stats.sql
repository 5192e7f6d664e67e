-- Lines, amounts, min, max and mean of the main amount per state and code.
WITH a AS (
    SELECT State, CoverageType,
           CASE WHEN CoverageType IN ('BI', 'UM', 'MED') THEN Limit1
                WHEN CoverageType = 'PD' THEN Limit3
                ELSE Deductible END AS Amount
    FROM coverage_lines
    WHERE CoverageType IN ('BI', 'PD', 'COMP', 'COLL', 'UM', 'MED')
)
SELECT State, CoverageType, count(*) AS Lines, count(Amount) AS Amounts,
       min(Amount) AS MinAmount, max(Amount) AS MaxAmount, avg(Amount) AS MeanAmount
FROM a
GROUP BY State, CoverageType
