-- Policy vehicles missing any of BI, PD, COMP, COLL (exact codes).
WITH g AS (
    SELECT PolicyNumber, VIN,
           bool_or(CoverageType = 'BI') AS bi, bool_or(CoverageType = 'PD') AS pd,
           bool_or(CoverageType = 'COMP') AS comp, bool_or(CoverageType = 'COLL') AS coll
    FROM coverage_lines
    GROUP BY PolicyNumber, VIN
)
SELECT PolicyNumber, VIN,
       list_filter([CASE WHEN NOT coalesce(bi, false) THEN 'BI' END,
                    CASE WHEN NOT coalesce(pd, false) THEN 'PD' END,
                    CASE WHEN NOT coalesce(comp, false) THEN 'COMP' END,
                    CASE WHEN NOT coalesce(coll, false) THEN 'COLL' END],
                   lambda x: x IS NOT NULL) AS Missing
FROM g
WHERE NOT (coalesce(bi, false) AND coalesce(pd, false) AND coalesce(comp, false)
           AND coalesce(coll, false))
