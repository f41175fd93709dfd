-- uses: members_snapshot rfm scorecard
WITH c AS (
  SELECT count(*) FILTER (WHERE churn_predicted = 1 AND has_credit_card = 0
                          AND member_tier IN ('Gold', 'Silver')) AS t1,
         count(*) FILTER (WHERE churn_predicted = 1 AND visit_frequency = 'low') AS t2,
         count(*) FILTER (WHERE churn_probability > 0.5 AND monetary_annual >= p85) AS t3
  FROM scored, scored_cut)
SELECT 1 AS priority, 'Credit Card Promotion' AS action,
       'At-Risk Non-Card Holders (Gold/Silver)' AS target_segment, t1 AS target_count,
       'At-risk members with high spend and no card yet: the card gives them a reason to stay' AS rationale,
       round_even(CAST(t1 AS DOUBLE) * 0.30::DOUBLE * 65.0::DOUBLE, 0) AS est_revenue_impact FROM c
UNION ALL
SELECT 2, 'Engagement Campaign', 'At-Risk Low-Frequency Visitors', t2,
       'At-risk members who seldom visit: bring them back before their term ends',
       round_even(CAST(t2 AS DOUBLE) * 0.20::DOUBLE * 65.0::DOUBLE, 0) FROM c
UNION ALL
SELECT 3, 'VIP Retention Program', 'At-Risk Top 15% by Spend', t3,
       'The highest spenders at risk: each one kept saves the most revenue',
       round_even(CAST(t3 AS DOUBLE) * 0.40::DOUBLE * 65.0::DOUBLE, 0) FROM c
