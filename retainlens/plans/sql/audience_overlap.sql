-- uses: members_snapshot rfm scorecard
SELECT in_card, in_engagement, in_vip, count(*) AS members FROM (
  SELECT (churn_predicted = 1 AND has_credit_card = 0 AND member_tier IN ('Gold', 'Silver')) AS in_card,
         (churn_predicted = 1 AND visit_frequency = 'low') AS in_engagement,
         (churn_probability > 0.5 AND monetary_annual >= p85) AS in_vip
  FROM scored, scored_cut)
WHERE in_card OR in_engagement OR in_vip
GROUP BY ALL
