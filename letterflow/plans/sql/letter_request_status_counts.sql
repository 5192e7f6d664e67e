-- Requests per letter type and lookup status.
WITH s AS (
    SELECT LetterType,
           CASE WHEN LetterType IS NULL OR LetterType NOT IN ('acknowledgment', 'denial')
                     THEN 'unknown_type'
                WHEN ClaimNumber IS NULL OR ClaimNumber NOT IN (SELECT ClaimNumber FROM claims)
                     THEN 'unknown_claim'
                ELSE 'ok' END AS Status
    FROM letter_requests
)
SELECT LetterType, Status, count(*) AS Requests
FROM s
GROUP BY LetterType, Status
