-- The twenty policies with the most claims.
SELECT CAST(row_number() OVER (ORDER BY Claims DESC, PolicyNumber) AS INTEGER) AS Rank,
       PolicyNumber, Claims
FROM (SELECT PolicyNumber, count(*) AS Claims FROM claims
      WHERE PolicyNumber IS NOT NULL GROUP BY PolicyNumber)
ORDER BY Rank
LIMIT 20
