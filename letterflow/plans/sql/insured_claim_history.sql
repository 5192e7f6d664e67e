-- Claims, distinct policies and first loss per normalised insured name.
WITH k AS (
    SELECT lower(trim(regexp_replace(nfc_normalize(InsuredName), '[\s\p{Z}]+', ' ', 'g')))
               AS NameKey,
           PolicyNumber, LossDate
    FROM claims
)
SELECT NameKey, count(*) AS Claims, count(DISTINCT PolicyNumber) AS Policies,
       min(LossDate) AS FirstLoss
FROM k
WHERE NameKey IS NOT NULL AND NameKey <> ''
GROUP BY NameKey
