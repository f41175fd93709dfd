-- uses: members_snapshot rfm scorecard
SELECT count(*) AS total_members, sum(churned) AS churned_count,
       sum(churned) / count(*) AS churn_rate, sum(churn_predicted) AS predicted_at_risk,
       avg(monetary_annual) AS avg_annual_spend
FROM scored
