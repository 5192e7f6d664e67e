-- Latest request per claim number and letter type, with the group size.
SELECT ClaimNumber, LetterType, RequestID, RequestedAt, Requests
FROM (
    SELECT *, row_number() OVER (PARTITION BY ClaimNumber, LetterType
                                 ORDER BY RequestedAt DESC, RequestID DESC) AS rn,
              count(*) OVER (PARTITION BY ClaimNumber, LetterType) AS Requests
    FROM letter_requests
    WHERE ClaimNumber IS NOT NULL AND LetterType IS NOT NULL
)
WHERE rn = 1
