-- uses: members_built rfm scorecard
SELECT member_id, has_credit_card, visit_frequency, recency_days, frequency_annual,
       monetary_annual, member_tier, churned, RFM_Score, cluster, segment,
       churn_probability, churn_predicted
FROM scored
