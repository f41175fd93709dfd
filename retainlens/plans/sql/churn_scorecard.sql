-- uses: members_snapshot rfm scorecard
SELECT member_id, churn_probability FROM scored
