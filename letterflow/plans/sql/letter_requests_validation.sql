-- Each letter request with the first rule it fails.
SELECT r.RequestID, r.ClaimNumber, r.LetterType,
       CASE WHEN r.ClaimNumber IS NULL OR regexp_matches(r.ClaimNumber, '^\s*$')
                 THEN 'missing_claim_number'
            WHEN r.LetterType IS NULL THEN 'missing_letter_type'
            WHEN r.LetterType NOT IN (SELECT LetterType FROM letter_templates) THEN 'unknown_letter_type'
            WHEN r.ClaimNumber NOT IN (SELECT ClaimNumber FROM claims) THEN 'unknown_claim'
       END AS Reason
FROM letter_requests r
