-- uses: members_snapshot rfm scorecard holdout
SELECT auc, positives, negatives FROM auc
