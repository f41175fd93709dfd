-- uses: members_snapshot rfm scorecard
SELECT count(*) FILTER (WHERE churn_predicted = 1 AND member_tier IN ('Gold', 'Silver')) AS n_at_risk,
       CAST(count(*) FILTER (WHERE churn_predicted = 1 AND member_tier IN ('Gold', 'Silver')) AS DOUBLE)
         * 130.0::DOUBLE * 0.50::DOUBLE AS revenue_opportunity
FROM scored
