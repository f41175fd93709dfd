-- uses: members_snapshot rfm scorecard
WITH c AS (
  SELECT count(*) FILTER (WHERE churn_predicted = 1 AND has_credit_card = 0
                          AND member_tier IN ('Gold', 'Silver')) AS t1,
         count(*) FILTER (WHERE churn_predicted = 1 AND visit_frequency = 'low') AS t2,
         count(*) FILTER (WHERE churn_probability > 0.5 AND monetary_annual >= p85) AS t3
  FROM scored, scored_cut)
SELECT round_even(CAST(t1 AS DOUBLE) * 0.30::DOUBLE * 65.0::DOUBLE, 0)
       + round_even(CAST(t2 AS DOUBLE) * 0.20::DOUBLE * 65.0::DOUBLE, 0)
       + round_even(CAST(t3 AS DOUBLE) * 0.40::DOUBLE * 65.0::DOUBLE, 0) AS total_opportunity
FROM c
