-- uses: members_snapshot rfm scorecard holdout
SELECT threshold, accuracy, correct, holdout FROM best
