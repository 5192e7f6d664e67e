-- Earliest request per claim number and letter type.
SELECT ClaimNumber, LetterType, RequestID, RequestedAt
FROM (
    SELECT *, row_number() OVER (PARTITION BY ClaimNumber, LetterType
                                 ORDER BY RequestedAt, RequestID) AS rn
    FROM letter_requests
    WHERE ClaimNumber IS NOT NULL AND LetterType IS NOT NULL
)
WHERE rn = 1
