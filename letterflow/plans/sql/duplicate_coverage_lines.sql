-- Coverage lines present more than once, NULLs equal to NULLs.
SELECT PolicyNumber, VIN, CoverageType, Limit1, Limit2, Limit3, Deductible, State,
       count(*) AS Copies
FROM coverage_lines
GROUP BY ALL
HAVING count(*) >= 2
