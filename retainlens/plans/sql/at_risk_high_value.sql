-- uses: members_snapshot rfm scorecard
SELECT member_id, member_tier, has_credit_card, churn_probability FROM scored
WHERE churn_predicted = 1 AND member_tier IN ('Gold', 'Silver')
