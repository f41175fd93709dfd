-- uses: members_snapshot rfm scorecard
SELECT segment, count(*) AS count,
       round_even(avg(CAST(churned AS DOUBLE)) * 100, 0) / 100 AS churn_rate,
       round_even(avg(monetary_annual) * 100, 0) / 100 AS avg_monetary
FROM scored GROUP BY segment
