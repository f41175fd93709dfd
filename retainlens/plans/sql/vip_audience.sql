-- uses: members_snapshot rfm scorecard
SELECT member_id, monetary_annual, churn_probability FROM scored, scored_cut
WHERE churn_probability > 0.5 AND monetary_annual >= p85
