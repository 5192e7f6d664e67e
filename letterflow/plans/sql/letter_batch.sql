-- Per request: lookup status (or no_template) and the letters it produced.
WITH rows_per_claim AS (
    SELECT c.ClaimNumber, count(*) AS n
    FROM claims c LEFT JOIN vehicles v ON c.ClaimID = v.ClaimID
    GROUP BY c.ClaimNumber
), s AS (
    SELECT r.RequestID, r.ClaimNumber, r.LetterType,
           CASE WHEN r.LetterType IS NULL OR r.LetterType NOT IN ('acknowledgment', 'denial')
                     THEN 'unknown_type'
                WHEN x.ClaimNumber IS NULL THEN 'unknown_claim'
                ELSE 'ok' END AS Status,
           x.n,
           r.LetterType IN (SELECT LetterType FROM letter_templates) AS has_template
    FROM letter_requests r
    LEFT JOIN rows_per_claim x ON r.ClaimNumber = x.ClaimNumber
)
SELECT RequestID, ClaimNumber, LetterType,
       CASE WHEN Status = 'ok' AND NOT has_template THEN 'no_template' ELSE Status END AS Status,
       CAST(CASE WHEN Status = 'ok' AND has_template THEN n ELSE 0 END AS BIGINT) AS Letters
FROM s
