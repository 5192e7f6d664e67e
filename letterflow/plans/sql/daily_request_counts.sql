-- Requests per calendar day and letter type.
SELECT CAST(RequestedAt AS DATE) AS Day, LetterType, count(*) AS Requests
FROM letter_requests
GROUP BY 1, 2
