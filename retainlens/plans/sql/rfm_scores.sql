-- uses: members_snapshot rfm
SELECT member_id, R, F, M, RFM_Score FROM rfm_scored
