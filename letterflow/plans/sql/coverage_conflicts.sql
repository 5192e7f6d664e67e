-- Policy vehicles with several states or several distinct BI limit pairs.
SELECT PolicyNumber, VIN,
       count(DISTINCT State) AS States,
       count(DISTINCT CASE WHEN CoverageType = 'BI'
                           THEN struct_pack(l1 := Limit1, l2 := Limit2) END) AS BiPairs
FROM coverage_lines
GROUP BY PolicyNumber, VIN
HAVING count(DISTINCT State) > 1
    OR count(DISTINCT CASE WHEN CoverageType = 'BI'
                           THEN struct_pack(l1 := Limit1, l2 := Limit2) END) > 1
