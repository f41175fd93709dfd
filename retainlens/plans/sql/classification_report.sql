-- uses: members_snapshot rfm scorecard holdout
SELECT label, precision, recall, f1, support FROM class_report
