-- uses: members_snapshot rfm scorecard
WITH s AS (
  SELECT segment, count(*) AS member_count,
         round_even(avg(CAST(churned AS DOUBLE)) * 100, 0) / 100 AS churn_rate,
         round_even(avg(CAST(recency_days AS DOUBLE)) * 100, 0) / 100 AS avg_recency,
         round_even(avg(CAST(frequency_annual AS DOUBLE)) * 100, 0) / 100 AS avg_frequency,
         round_even(avg(monetary_annual) * 100, 0) / 100 AS avg_monetary,
         round_even(avg(CAST(has_credit_card AS DOUBLE)) * 100, 0) / 100 AS credit_card_pct
  FROM scored GROUP BY segment)
SELECT *, round_even(CAST(member_count AS DOUBLE) * churn_rate * 65.0::DOUBLE, 0) AS revenue_at_risk
FROM s
