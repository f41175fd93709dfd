-- uses: members_snapshot rfm scorecard holdout
SELECT 'evaluation' AS section, 'accuracy' AS metric, (SELECT max(accuracy) FROM best) AS value
UNION ALL SELECT 'evaluation', 'threshold', (SELECT max(threshold) FROM best)
UNION ALL SELECT 'evaluation', 'roc_auc', (SELECT auc FROM auc)
UNION ALL SELECT label, 'precision', precision FROM class_report WHERE precision IS NOT NULL
UNION ALL SELECT label, 'recall', recall FROM class_report WHERE recall IS NOT NULL
UNION ALL SELECT label, 'f1', f1 FROM class_report WHERE f1 IS NOT NULL
UNION ALL SELECT label, 'support', CAST(support AS DOUBLE) FROM class_report
UNION ALL SELECT 'revenue', 'at_risk_high_value',
  CAST(count(*) FILTER (WHERE churn_predicted = 1 AND member_tier IN ('Gold', 'Silver')) AS DOUBLE)
  FROM scored
UNION ALL SELECT 'revenue', 'revenue_opportunity',
  CAST(count(*) FILTER (WHERE churn_predicted = 1 AND member_tier IN ('Gold', 'Silver')) AS DOUBLE)
  * 130.0::DOUBLE * 0.50::DOUBLE FROM scored
