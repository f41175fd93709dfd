-- uses: members_snapshot rfm scorecard
SELECT member_id, z_recency, z_frequency, z_monetary FROM z
