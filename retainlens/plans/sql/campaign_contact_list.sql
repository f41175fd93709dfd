-- uses: members_built rfm scorecard
WITH offers AS (
  SELECT s.member_id, a.household_id, lower(trim(a.email, E' \t')) AS email, s.monetary_annual,
    CASE WHEN s.churn_probability > 0.5 AND s.monetary_annual >= p85 THEN 0.40
         WHEN s.has_credit_card = 0 AND s.member_tier IN ('Gold', 'Silver') THEN 0.30
         WHEN s.visit_frequency = 'low' THEN 0.20 END AS rate
  FROM scored s JOIN built_members b USING (member_id)
    JOIN member_accounts a ON a.member_id = b.account_id, scored_cut
  WHERE s.churn_predicted = 1),
placed AS (
  SELECT *, row_number() OVER (
    PARTITION BY household_id, CASE WHEN household_id IS NULL THEN member_id END
    ORDER BY rate DESC, monetary_annual DESC, member_id) AS place
  FROM offers WHERE rate IS NOT NULL AND email <> '')
SELECT member_id, household_id, email,
  CASE rate WHEN 0.40 THEN 'VIP Retention Program' WHEN 0.30 THEN 'Credit Card Promotion'
            ELSE 'Engagement Campaign' END AS action
FROM placed WHERE place = 1
