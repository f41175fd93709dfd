-- uses: snapshot
SELECT DISTINCT member_id, exported_at, reason FROM snapshot_checked WHERE reason IS NOT NULL
