-- uses: members_snapshot rfm scorecard holdout
SELECT threshold, correct, CASE WHEN holdout = 0 THEN NULL ELSE correct / holdout END AS accuracy
FROM sweep
