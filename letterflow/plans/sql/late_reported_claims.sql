-- Claims reported more than 180 days after the loss, with the lag in days.
SELECT ClaimID, ClaimNumber, LossDate, ReportedAt,
       CAST(date_diff('day', LossDate, CAST(ReportedAt AS DATE)) AS INTEGER) AS LagDays
FROM claims
WHERE LossDate IS NOT NULL
  AND ReportedAt > CAST(LossDate AS TIMESTAMP) + INTERVAL 180 DAY
