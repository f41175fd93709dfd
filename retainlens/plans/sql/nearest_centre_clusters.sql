-- uses: members_snapshot rfm scorecard
SELECT member_id, cluster FROM clustered
