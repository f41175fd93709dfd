-- uses: snapshot
SELECT * FROM snapshot_members ORDER BY member_id LIMIT 5
