-- Claims per month of loss and those reported more than 180 days later.
SELECT CAST(date_trunc('month', LossDate) AS DATE) AS Month, count(*) AS Claims,
       count(*) FILTER (WHERE ReportedAt > CAST(LossDate AS TIMESTAMP) + INTERVAL 180 DAY) AS Late
FROM claims
GROUP BY 1
