-- uses: members_snapshot rfm scorecard
SELECT driver, category, round_even(rate * 1000, 0) / 1000 AS churn_rate FROM (
  SELECT 'Credit Card' AS driver,
         CASE has_credit_card WHEN 0 THEN 'No Credit Card' ELSE 'Has Credit Card' END AS category,
         avg(CAST(churned AS DOUBLE)) AS rate
  FROM scored GROUP BY has_credit_card
  UNION ALL SELECT 'Visit Frequency', visit_frequency, avg(CAST(churned AS DOUBLE))
  FROM scored GROUP BY visit_frequency
  UNION ALL SELECT 'Member Tier', member_tier, avg(CAST(churned AS DOUBLE))
  FROM scored GROUP BY member_tier)
