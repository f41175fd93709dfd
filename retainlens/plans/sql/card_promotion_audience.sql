-- uses: members_snapshot rfm scorecard
SELECT member_id, member_tier, churn_probability FROM scored
WHERE churn_predicted = 1 AND has_credit_card = 0 AND member_tier IN ('Gold', 'Silver')
