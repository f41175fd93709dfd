-- uses: members_snapshot rfm scorecard
SELECT cluster, members, mean_rfm, segment FROM naming
