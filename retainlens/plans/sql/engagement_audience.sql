-- uses: members_snapshot rfm scorecard
SELECT member_id, member_tier, frequency_annual, churn_probability FROM scored
WHERE churn_predicted = 1 AND visit_frequency = 'low'
