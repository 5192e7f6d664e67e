-- Placeholders per template, their uses and whether letter rows fill them.
SELECT LetterType, Placeholder, count(*) AS Uses,
       Placeholder IN ('RequestID', 'ClaimNumber', 'LetterType', 'Status', 'PolicyNumber',
                       'InsuredName', 'LossDate', 'Vehicle', 'BI_PerPerson', 'BI_PerAccident',
                       'PD_Limit', 'COMP_Ded', 'COLL_Ded', 'CoverageDescription',
                       'DenialReason') AS Known
FROM (SELECT LetterType,
             unnest(regexp_extract_all(Template, '\{([\p{L}\p{Nd}_]+)\}', 1)) AS Placeholder
      FROM letter_templates)
GROUP BY LetterType, Placeholder
