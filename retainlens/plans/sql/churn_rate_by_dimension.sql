-- uses: snapshot
SELECT dimension, category, count(*) AS members, sum(churned) AS churned,
       sum(churned) / count(*) AS churn_rate
FROM (
  SELECT 'has_credit_card' AS dimension, CAST(has_credit_card AS VARCHAR) AS category, churned FROM snapshot_members
  UNION ALL SELECT 'visit_frequency', visit_frequency, churned FROM snapshot_members
  UNION ALL SELECT 'member_tier', member_tier, churned FROM snapshot_members)
GROUP BY dimension, category
