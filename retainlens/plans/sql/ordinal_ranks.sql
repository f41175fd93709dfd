-- uses: snapshot
SELECT member_id,
       row_number() OVER (ORDER BY frequency_annual, member_id) AS freq_rank,
       row_number() OVER (ORDER BY monetary_annual, member_id) AS spend_rank
FROM snapshot_members
