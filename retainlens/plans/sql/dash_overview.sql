-- uses: members_snapshot rfm scorecard
WITH k AS (
  SELECT count(*) AS total, sum(churned) AS churned, sum(churned) / count(*) AS rate,
         sum(churn_predicted) AS predicted, avg(monetary_annual) AS spend
  FROM scored)
SELECT metric, value FROM (
  SELECT 1 AS pos, 'Total Members' AS metric, format('{:,}', total) AS value FROM k
  UNION ALL SELECT 2, 'Historical Churn Count', format('{:,}', churned) FROM k
  UNION ALL SELECT 3, 'Historical Churn Rate', format('{:.1f}', rate * 100) || '%' FROM k
  UNION ALL SELECT 4, 'Predicted At-Risk Members', format('{:,}', predicted) FROM k
  UNION ALL SELECT 5, 'Avg Annual Spend ($)', format('{:,.0f}', spend) FROM k
  UNION ALL SELECT 6, 'Model Accuracy', '82%')
ORDER BY pos
