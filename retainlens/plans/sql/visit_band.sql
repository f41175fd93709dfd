-- uses: snapshot
SELECT member_id, frequency_annual,
       CASE WHEN frequency_annual < 6 THEN 'low' WHEN frequency_annual < 20 THEN 'medium'
            ELSE 'high' END AS band
FROM snapshot_members
