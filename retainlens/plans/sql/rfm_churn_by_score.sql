-- uses: members_built rfm
SELECT RFM_Score, count(*) AS members, avg(CAST(churned AS DOUBLE)) AS churn_rate
FROM rfm_scored GROUP BY RFM_Score
